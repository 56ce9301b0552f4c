"""Spark MLlib models trained on the portfolio data."""
