-- What an ingestion after each load reads, keeps and rejects.
-- uses: parsed_rows, raw_records, required_fields
WITH runs AS (SELECT feed, unnest([1, 2, 3]) AS run_no FROM required_fields),
seen AS (SELECT feed, batch, p.subject_id, fields FROM parsed_rows p JOIN raw_records USING (feed, row_seq))
SELECT run_no, runs.feed, count(batch) AS raw_rows,
    count(DISTINCT fields) FILTER (subject_id IS NOT NULL) AS valid_rows,
    raw_rows - valid_rows AS error_rows, count(subject_id) - valid_rows AS duplicate_rows,
    count(*) FILTER (batch = run_no) AS new_rows
FROM runs LEFT JOIN seen ON seen.feed = runs.feed AND batch <= run_no
GROUP BY run_no, runs.feed
