"""Batch jobs. Each entry point takes a SparkSession and the directory containing the input tables."""
