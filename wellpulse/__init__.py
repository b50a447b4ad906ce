"""Well production forecasting and forecast service monitoring on Spark."""

__version__ = "0.1.0"
