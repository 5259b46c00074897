"""Demand, stock and expiry analytics for a medicine supply chain, on Apache Spark."""

__version__ = "0.1.0"
