"""Songmart: a sales data mart for a music shop, built and queried with Apache Spark."""

__version__ = "0.1.0"
