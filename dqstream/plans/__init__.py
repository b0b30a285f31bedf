"""Predefined queries over a directory of input tables, each taking ``(spark, data_dir)``."""
