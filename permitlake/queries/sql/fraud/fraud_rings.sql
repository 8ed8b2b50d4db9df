-- Connected groups of fast trainees and overloaded instructors.
-- uses: silver_classes, alert_fast_training, alert_instructor_overload
WITH RECURSIVE links AS (
    SELECT DISTINCT subject_id, instructor
    FROM silver_classes
    SEMI JOIN alert_fast_training USING (subject_id)
    SEMI JOIN alert_instructor_overload USING (instructor, event_date)
), colleagues AS (
    SELECT DISTINCT a.instructor, b.instructor AS colleague FROM links a JOIN links b USING (subject_id)
), reach(instructor, ring_id) AS (
    SELECT instructor, min(subject_id) FROM links GROUP BY instructor
    UNION SELECT colleague, ring_id FROM reach JOIN colleagues USING (instructor)
), members AS (
    SELECT subject_id, instructor, min(ring_id) AS ring_id FROM links JOIN reach USING (instructor) GROUP BY ALL
)
SELECT DISTINCT subject_id, ring_id, count(DISTINCT subject_id) OVER ring AS ring_subjects,
    count(DISTINCT instructor) OVER ring AS ring_instructors
FROM members WINDOW ring AS (PARTITION BY ring_id)
