"""Ready-made queries: each takes a session and a data folder, runs a job and returns its result.

The folder holds `class_feed.parquet`, `exam_feed.parquet`, `registry_feed.parquet` and the other input
tables that the README lists. Whatever a query stores goes to a fresh folder in shared scratch space;
to keep outputs, call the jobs with a root of your own. `sql/` states the same results in plain SQL.
"""
