"""A stock-trading data warehouse built from Spark jobs over Parquet."""

__version__ = "0.1.0"
