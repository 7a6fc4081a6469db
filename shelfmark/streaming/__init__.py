"""Structured Streaming queries that update persistent tables as data arrives."""
