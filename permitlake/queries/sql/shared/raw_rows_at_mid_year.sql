-- The raw rows loaded before the mid-year close.
SELECT * FROM ${raw_rows} WHERE loaded_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
