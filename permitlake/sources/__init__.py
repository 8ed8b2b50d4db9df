"""Readers for feed tables, folders of delivered CSV files and the delivery archive."""
