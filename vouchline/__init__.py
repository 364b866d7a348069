"""Referral validation, fraud screening and data profiling on Apache Spark."""

__version__ = "0.1.0"
