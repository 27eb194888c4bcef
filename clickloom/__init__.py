"""Load, validate and analyse advertising events with Apache Spark."""

__version__ = "0.1.0"
