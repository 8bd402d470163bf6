"""Triangle counting for large graphs and frequency statistics for integer streams, on Spark."""

__version__ = "0.1.0"
