"""Warehouse table models, each defined as a function that transforms input DataFrames into a DataFrame."""
