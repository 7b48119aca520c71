"""Transformations and models that take DataFrames and return DataFrames."""
