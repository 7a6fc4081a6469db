"""Clean, profile and classify large collections of labelled articles on Apache Spark."""

__version__ = "0.1.0"
