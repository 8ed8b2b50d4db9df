-- The usable rows with accents folded in class and exam types.
SELECT * REPLACE (regexp_replace(translate(kind, 'áéíóúüñ', 'aeiouun'), '[\x{300}-\x{36f}]', '', 'g') AS kind)
FROM ${usable_rows}
