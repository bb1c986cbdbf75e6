"""Hourly service-level-objective features from five-minute service metrics, on Spark."""

__version__ = "0.1.0"
