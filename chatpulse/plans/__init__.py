"""Runnable jobs: each takes a SparkSession and a data directory and returns its result."""
