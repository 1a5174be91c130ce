"""Batch jobs. Each takes a SparkSession and paths, and writes its output to storage."""
