"""Structured Streaming jobs: the silver merge and gold views updated incrementally from bronze."""
