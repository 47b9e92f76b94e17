"""Predict how many people own a game from its store listing, on Apache Spark."""

__version__ = "0.1.0"
