"""Incremental jobs that merge new data into existing tables without a full rebuild."""
