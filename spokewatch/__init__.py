"""Ingest, clean, store and analyse stolen-bike reports on Apache Spark."""

__version__ = "0.1.0"
