"""Job entry points. Each takes a SparkSession, an input directory and settings, and returns a DataFrame."""
