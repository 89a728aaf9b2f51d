"""Batch jobs that compose sources, operators and tables: ingest, sync, refine and maintenance."""
