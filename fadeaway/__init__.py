"""Forecast basketball player ratings one to five seasons ahead with Spark."""

__version__ = "0.1.0"
