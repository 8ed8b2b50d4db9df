"""Fraud scoring models trained on the per-person features."""
