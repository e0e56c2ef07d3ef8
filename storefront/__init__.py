"""E-commerce analytics on PySpark: ingestion, data quality, reporting, streaming and models."""

__version__ = "0.1.0"
