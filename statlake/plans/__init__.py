"""Jobs and reports, organized into one package per subject area.

Each package has a ``queries`` module whose functions take a SparkSession and a directory of raw tables. The other
modules take and return DataFrames, so they also work with stored tables and streams.
"""
