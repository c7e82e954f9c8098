"""Player form, next-match forecasts and season analytics for fantasy football, on Spark."""

__version__ = "0.1.0"
