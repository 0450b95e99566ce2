"""Event curation, data quality checks and run tracking on Apache Spark."""

__version__ = "0.1.0"
