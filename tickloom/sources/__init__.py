"""Data sources and sinks: schemas, tables, streams and working directories."""
