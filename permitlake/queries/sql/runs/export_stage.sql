-- The compliance table as it reads back from CSV.
-- uses: compliance_table
SELECT * EXCLUDE (has_all_types, all_passed) REPLACE (nullif(licence_status, '') AS licence_status)
FROM compliance_table
