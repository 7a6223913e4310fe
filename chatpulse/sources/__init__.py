"""Data sources and sinks: input tables, logs, output tables and the shared workspace."""
