-- Invalid ids that are a number once their decoration is removed.
-- uses: parsed_rows, readings
WITH rejected AS (
    SELECT feed, row_seq, raw_subject_id,
        regexp_replace(translate(as_word, '０１２３４５６７８９', '0123456789'), '^([a-z]{1,3} ?|[+-])|\.0$', '', 'g')
            AS bare
    FROM parsed_rows JOIN readings ON raw = raw_subject_id WHERE subject_id IS NULL
), repaired AS (
    SELECT feed, row_seq, raw_subject_id, TRY_CAST(replace(bare, '.', '') AS BIGINT) AS subject_id
    FROM rejected WHERE regexp_full_match(bare, '\d+|\d{1,3}(\.\d{3})+')
)
SELECT *, EXISTS (FROM parsed_rows p WHERE p.subject_id = r.subject_id) AS is_known
FROM repaired r WHERE subject_id IS NOT NULL
