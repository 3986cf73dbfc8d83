"""Readers for delimited text, JSON, Parquet, Feather and SQL databases, exposed through ``loader.load_data``."""
