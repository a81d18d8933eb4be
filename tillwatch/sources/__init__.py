"""Data sources and sinks: table schemas, CSV files and the store."""
