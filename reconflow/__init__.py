"""Order reconciliation and catalog synchronisation on Spark DataFrames."""

__version__ = "0.1.0"
