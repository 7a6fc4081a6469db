"""Persistent tables that are updated incrementally in batches instead of being rebuilt."""
