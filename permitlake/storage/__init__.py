"""Storage layer: the warehouse, incrementally updated tables and shared scratch storage."""
