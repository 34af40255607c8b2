"""Prepare, classify and evaluate collections of small images with Apache Spark."""

__version__ = "0.1.0"
