"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries read a snapshot of the data as of one daily run. Jobs run in dry-run mode: recorded
storefront responses are replayed, and output is written to a new directory in shared scratch space.
"""
