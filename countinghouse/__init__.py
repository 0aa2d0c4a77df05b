"""Sales, delivery, subscription and ledger analytics on Apache Spark."""

__version__ = "0.1.0"
