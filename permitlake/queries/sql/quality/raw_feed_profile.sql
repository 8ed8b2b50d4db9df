-- Copies and nulls in the raw feeds.
-- uses: raw_records, required_fields
WITH names AS (
    SELECT feed, len(required) AS width, unnest(required) AS column_name, generate_subscripts(required, 1) AS place
    FROM required_fields
)
SELECT feed, column_name, count(row_seq) AS row_count, row_count - count(DISTINCT fields) AS duplicate_rows,
    round_even(duplicate_rows * 10000 / nullif(row_count, 0), 0) / 100 AS pct_duplicates,
    row_count - count(fields[place]) AS null_count,
    round_even(null_count * 10000 / nullif(row_count, 0), 0) / 100 AS pct_null,
    round_even(sum(width - list_count(fields)) * 10000 / (row_count * width), 0) / 100 AS mean_pct_null
FROM names LEFT JOIN raw_records USING (feed) GROUP BY feed, column_name, width
