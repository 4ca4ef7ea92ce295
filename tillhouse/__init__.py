"""A retail data warehouse on Spark: load and validate point-of-sale data, build a star schema and report on it."""

__version__ = "0.1.0"
