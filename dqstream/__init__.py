"""Data-quality checks for transaction streams and tables, built on PySpark."""

__version__ = "0.1.0"
