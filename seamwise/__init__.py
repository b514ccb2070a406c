"""Build long daily time series from short, independently scaled search-interest exports with Apache Spark."""

__version__ = "0.1.0"
