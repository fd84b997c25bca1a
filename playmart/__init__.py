"""A Spark warehouse that builds a validated star schema and reports from music app JSON logs."""

__version__ = "0.1.0"
