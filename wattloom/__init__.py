"""Household energy analytics on Spark: from raw meter readings to features, forecasts and reports."""

__version__ = "0.1.0"
