"""Tillhouse: a restaurant order lakehouse on Spark, from CSV ingestion to reports and models."""

__version__ = "0.1.0"
