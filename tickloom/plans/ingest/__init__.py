"""Ingestion layer: price service responses, tick messages and the tick topic."""
