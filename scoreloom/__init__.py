"""Multiclass classification of count tables on Spark: features, models, losses and blends."""

__version__ = "0.1.0"
