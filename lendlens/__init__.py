"""Clean, explore, model and monitor loan applications with Apache Spark."""

__version__ = "0.1.0"
