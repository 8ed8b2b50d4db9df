-- The profile of the silver tables and the facts.
-- uses: silver_classes, silver_exams, silver_registry, fact_classes, fact_exams
WITH records(table_name, record) AS (
    SELECT 'silver_classes', to_json(t) FROM silver_classes t
    UNION ALL SELECT 'silver_exams', to_json(t) FROM silver_exams t
    UNION ALL SELECT 'silver_registry', to_json(t) FROM silver_registry t
    UNION ALL SELECT 'fact_classes', to_json(t) FROM fact_classes t
    UNION ALL SELECT 'fact_exams', to_json(t) FROM fact_exams t
), copies AS (
    SELECT table_name, count(*) - count(DISTINCT record) AS duplicate_rows FROM records GROUP BY ALL
), cells AS (
    SELECT table_name, column_name, json_type(record -> column_name) AS kind,
        CASE WHEN kind IN ('BIGINT', 'UBIGINT') THEN (record ->> column_name)::BIGINT END AS number
    FROM (SELECT *, unnest(json_keys(record)) AS column_name FROM records)
), profiles AS (
    SELECT table_name, column_name, count(*) AS row_count, duplicate_rows,
        round_even(duplicate_rows * 10000 / row_count, 0) / 100 AS pct_duplicates,
        count(*) FILTER (kind = 'NULL') AS null_count,
        round_even(null_count * 10000 / row_count, 0) / 100 AS pct_null,
        round_even(avg(number::HUGEINT * 100), 0) / 100 AS mean_value,
        round_even(stddev_samp(number) * 100, 0) / 100 AS std_value, min(number)::DOUBLE AS min_value,
        quantile_cont(number, 0.25) AS p25, quantile_cont(number, 0.5) AS p50,
        quantile_cont(number, 0.75) AS p75, max(number)::DOUBLE AS max_value
    FROM cells JOIN copies USING (table_name) GROUP BY table_name, column_name, duplicate_rows
)
SELECT * REPLACE (coalesce(column_name, 'ALL') AS column_name, coalesce(row_count, 0) AS row_count)
FROM unnest(['silver_classes', 'silver_exams', 'silver_registry', 'fact_classes', 'fact_exams']) AS t(table_name)
LEFT JOIN profiles USING (table_name)
