"""Event-time analytics for chat messages on Apache Spark, in batch and streaming modes."""

__version__ = "0.1.0"
