"""Market analysis: derived bars, trends, tick-level metrics, volume and co-movement."""
