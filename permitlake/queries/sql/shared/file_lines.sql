-- Each file's non-blank lines split into unquoted fields; line 0 is the header.
WITH split AS (
    SELECT file_id, list_filter(regexp_split_to_array(regexp_replace(csv_text, '^\x{feff}', ''), '\r?\n'),
        lambda line: regexp_matches(line, '[^ \t]')) AS lines
    FROM feed_files
), numbered AS (
    SELECT file_id, generate_subscripts(lines, 1) - 1 AS line_no, unnest(lines) AS line FROM split
)
SELECT file_id, line_no, list_transform(regexp_extract_all(',' || line, ',((?:"[^"]*"|[^,])*)', 1),
    lambda f: if(regexp_full_match(f, '"([^"]|"")*"'), replace(f[2:-2], '""', '"'), f)) AS fields
FROM numbered
