-- One row per raw row and text field.
-- uses: raw_records, required_fields
SELECT feed, unnest(required) AS field_name, unnest(fields) AS raw
FROM raw_records JOIN required_fields USING (feed)
