"""Incremental ingestion, sync, merge and analytics of trending-video feeds on Spark."""

__version__ = "0.1.0"
