"""Spark jobs that turn dirty shop, API and log data into trustworthy tables and reports."""

__version__ = "0.1.0"
