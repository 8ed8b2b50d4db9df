-- The state of the nine foreign keys.
-- uses: dim_subject, dim_date, dim_instructor, dim_registry, fact_classes, fact_exams
-- uses: compliance_table, fraud_alerts
WITH links(child_table, parent_table, via) AS (VALUES
    ('fact_classes', 'dim_subject', 'person'), ('fact_classes', 'dim_date', 'day'),
    ('fact_classes', 'dim_instructor', 'instructor'),
    ('fact_exams', 'dim_subject', 'person'), ('fact_exams', 'dim_date', 'day'),
    ('dim_registry', 'dim_subject', 'person'), ('dim_registry', 'dim_date', 'day'),
    ('compliance_table', 'dim_subject', 'person'), ('fraud_alerts', 'dim_subject', 'id')
), parents(via, ref) AS (
    SELECT unnest(['person', 'id']), unnest([subject_key, subject_id]) FROM dim_subject
    UNION ALL SELECT 'day', date_key FROM dim_date
    UNION ALL SELECT 'instructor', instructor_key FROM dim_instructor
), children(child_table, via, ref) AS (
    SELECT 'fact_classes', unnest(['person', 'day', 'instructor']), unnest([subject_key, date_key, instructor_key])
    FROM fact_classes
    UNION ALL SELECT 'fact_exams', unnest(['person', 'day']), unnest([subject_key, date_key]) FROM fact_exams
    UNION ALL SELECT 'dim_registry', unnest(['person', 'day']), unnest([subject_key, date_key]) FROM dim_registry
    UNION ALL SELECT 'compliance_table', 'person', subject_key FROM compliance_table
    UNION ALL SELECT 'fraud_alerts', 'id', subject_id FROM fraud_alerts
), families AS (
    SELECT child_table, via, c.ref, p.ref IS NOT NULL AS has_parent, count(*) AS size
    FROM children c LEFT JOIN parents p USING (via, ref) GROUP BY ALL
)
SELECT child_table, parent_table, coalesce(sum(size), 0)::BIGINT AS child_rows,
    coalesce(sum(size) FILTER (ref IS NULL), 0)::BIGINT AS null_keys,
    coalesce(sum(size) FILTER (ref IS NOT NULL AND NOT has_parent), 0)::BIGINT AS orphan_rows,
    (SELECT count(*) FROM parents p WHERE p.via = links.via) - count(*) FILTER (has_parent) AS unused_parents,
    coalesce(max(size) FILTER (has_parent), 0) AS max_children
FROM links LEFT JOIN families USING (child_table, via) GROUP BY child_table, parent_table, links.via
