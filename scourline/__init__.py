"""Data-quality and log-processing jobs for Apache Spark."""

__version__ = "0.1.0"
