"""Starcast predicts the star rating a user would give a business, using Spark DataFrames and Spark ML."""

__version__ = "0.1.0"
