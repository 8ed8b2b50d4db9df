-- Groups of near-equal instructor names, found by comparing every pair of similar length.
-- uses: silver_classes
WITH RECURSIVE names AS (
    SELECT instructor, count(*) AS classes,
        regexp_replace(translate(lower(instructor), 'áéíóúüñ', 'aeiouun'), '[\t-\r\x{85}\pZ]+', ' ', 'g') AS plain
    FROM silver_classes WHERE instructor IS NOT NULL GROUP BY instructor
), near AS (
    SELECT a.plain AS shorter, b.plain AS longer
    FROM names a JOIN names b ON length(b.plain) - length(a.plain) IN (0, 1)
    WHERE CASE WHEN length(a.plain) >= 12 AND a.plain <> b.plain
            AND (a.plain[:5] = b.plain[:5] OR a.plain[-5:] = b.plain[-5:])
        THEN list_bool_or(list_transform(range(length(b.plain)), lambda i: left(a.plain, i) = left(b.plain, i)
            AND suffix(a.plain, substr(b.plain, i + 2)))) END
), matches(plain, other) AS (
    SELECT shorter, longer FROM near UNION SELECT longer, shorter FROM near
), reach(plain, origin) AS (
    SELECT plain, plain FROM names UNION SELECT other, origin FROM reach JOIN matches USING (plain)
), members AS (
    SELECT instructor, classes, min(origin) AS origin FROM names JOIN reach USING (plain) GROUP BY ALL
)
SELECT instructor, classes,
    first(instructor) OVER (PARTITION BY origin ORDER BY classes DESC, instructor) AS canonical_name,
    count(*) OVER (PARTITION BY origin) AS group_names,
    sum(classes) OVER (PARTITION BY origin)::BIGINT AS group_classes
FROM members
