"""Credit-default analytics on Spark: account layers, scorecards, models and model monitoring."""

__version__ = "0.1.0"
