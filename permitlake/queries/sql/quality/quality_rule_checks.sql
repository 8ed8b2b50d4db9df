-- The outcome of each declared rule.
-- uses: raw_cells, readings, required_fields
WITH tallies AS (
    SELECT rule_id, count(c.feed) AS checked_rows, count(c.feed) FILTER (CASE
        WHEN check_kind = 'not_null' THEN coalesce(as_word, '') = ''
        WHEN check_kind = 'valid_id' THEN as_id IS NULL
        WHEN raw IS NULL THEN false
        WHEN check_kind = 'one_of' THEN NOT coalesce(list_contains(allowed_values, as_word), false)
        WHEN check_kind = 'number_between' THEN as_hours IS NULL OR as_hours < min_number OR as_hours > max_number
        ELSE as_day IS NULL OR as_day < min_date OR as_day > max_date END) AS failed_rows,
        failed_rows / greatest(checked_rows, 1) AS fail_share
    FROM quality_rules q JOIN required_fields USING (feed)
    LEFT JOIN raw_cells c ON c.feed = q.feed AND c.field_name = q.field_name
    LEFT JOIN readings USING (raw)
    WHERE list_contains(required, q.field_name)
        AND check_kind IN ('not_null', 'valid_id', 'one_of', 'number_between', 'date_between')
    GROUP BY rule_id
)
SELECT rule_id, checked_rows, failed_rows, fail_share,
    CASE WHEN fail_share IS NULL THEN 'invalid'
        WHEN fail_share > coalesce(max_fail_share, 0) THEN 'failed' ELSE 'passed' END AS outcome
FROM quality_rules LEFT JOIN tallies USING (rule_id)
