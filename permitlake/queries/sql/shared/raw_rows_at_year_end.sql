-- The raw rows loaded before the year-end close.
SELECT * FROM ${raw_rows} WHERE loaded_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
