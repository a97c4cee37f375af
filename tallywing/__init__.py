"""Ingestion, models and reports for a winter bird count, its support desk and its social feed."""

__version__ = "0.1.0"
