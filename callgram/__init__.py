"""Prepare, classify and explain malware API-call sequences with Apache Spark."""

__version__ = "0.1.0"
