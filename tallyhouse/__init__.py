"""Tallyhouse: Spark data pipelines for a multi-seller online marketplace."""

__version__ = "0.1.0"
