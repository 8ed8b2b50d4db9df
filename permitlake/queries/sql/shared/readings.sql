-- How each distinct raw text reads as a category, a name, an id, hours and a day.
-- uses: raw_cells
WITH stripped AS (
    SELECT raw, regexp_replace(raw, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS text
    FROM (SELECT DISTINCT raw FROM raw_cells)
), read AS (
    SELECT *,
        CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN TRY_CAST(text AS DOUBLE) END AS number,
        CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                THEN try_strptime(text[:10], '%Y-%m-%d')
            WHEN regexp_full_match(text, '\d\d/\d\d/\d{4}') THEN try_strptime(text, '%m/%d/%Y') END AS moment
    FROM stripped
)
SELECT raw, lower(text) AS as_word,
    coalesce(array_to_string(list_transform(regexp_extract_all(text, '\pL+|\PL+'),
        lambda run: upper(run[1]) || lower(run[2:])), ''), text) AS as_name,
    CASE WHEN regexp_full_match(text, '\d+') THEN TRY_CAST(text AS BIGINT) END AS as_id,
    CASE WHEN number = floor(number) THEN TRY_CAST(number AS INTEGER) END AS as_hours,
    CASE WHEN year(moment) BETWEEN 1678 AND 2261 THEN moment::DATE END AS as_day
FROM read
