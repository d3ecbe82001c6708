"""Payment, complaint and economic-indicator analytics on Apache Spark."""

__version__ = "0.1.0"
