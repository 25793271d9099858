"""Whole jobs: each function takes ``(spark, base_dir)``, reads the input
tables of that folder and returns the result DataFrame."""
