"""Clickloom transforms raw web and app event exports into a star-schema warehouse on Spark."""

__version__ = "0.1.0"
