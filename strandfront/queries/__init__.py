"""Predefined queries over a folder of Parquet tables. Each takes ``(spark, folder)``."""
