"""Volatility alerts: generation, message formatting, logging and rule testing."""
