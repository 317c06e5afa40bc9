"""A grocery sales data warehouse on Spark that loads raw CSV files into a validated star schema."""

__version__ = "0.1.0"
