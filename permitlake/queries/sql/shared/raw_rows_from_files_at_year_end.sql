-- The raw rows of the files received before the year-end close.
SELECT * FROM ${raw_rows_from_files} WHERE loaded_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
