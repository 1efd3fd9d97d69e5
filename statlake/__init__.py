"""A Spark warehouse for public statistics that turns raw source files into clean tables and dashboard views."""

__version__ = "0.1.0"
