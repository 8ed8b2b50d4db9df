"""Batch jobs that read one warehouse layer and write the next."""
