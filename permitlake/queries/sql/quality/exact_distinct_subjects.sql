-- The exact rows and people per feed and period.
-- uses: usable_rows
WITH labelled AS (
    SELECT feed AS f, subject_id, strftime(event_date, '%Y') AS y, y || '-Q' || quarter(event_date) AS q,
        strftime(event_date, '%Y-%m') AS m
    FROM usable_rows
)
SELECT coalesce(f, 'ALL') AS feed, coalesce(m, q, y, 'ALL') AS period_label, count(*) AS row_count,
    count(DISTINCT subject_id) AS subjects
FROM labelled GROUP BY ROLLUP (f), ROLLUP (y, q, m) HAVING count(*) > 0
