"""Spark SQL expression builders and the DataFrame helpers that apply them."""
