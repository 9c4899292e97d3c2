"""Starloom turns a shop's messy file exports into a star-schema warehouse with Spark."""

__version__ = "0.1.0"
