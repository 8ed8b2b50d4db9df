"""Structured Streaming jobs that update tables and alerts as new rows and files arrive."""
