"""Customer-transaction and exchange-rate analytics on Apache Spark."""

__version__ = "0.2.0"
