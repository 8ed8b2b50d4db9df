-- Overloaded days with all spellings of a name counted together.
-- uses: instructor_days, instructor_aliases
SELECT canonical_name, event_date, sum(d.classes)::BIGINT AS classes, count(*) AS spellings,
    bool_and(d.classes <= 10) AS hidden
FROM instructor_days d JOIN instructor_aliases USING (instructor)
GROUP BY ALL HAVING sum(d.classes) > 10
