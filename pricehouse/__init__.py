"""A price and exchange-rate warehouse on PySpark."""

__version__ = "0.2.0"
