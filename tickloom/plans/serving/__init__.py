"""Serving queries for the API and dashboard: recent bars, candlesticks, alert feeds and labels."""
