"""Cleaning, storage and analysis of e-commerce clickstream events on Apache Spark."""

__version__ = "0.1.0"
