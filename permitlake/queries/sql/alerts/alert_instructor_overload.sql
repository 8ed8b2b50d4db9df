-- Instructors' days with over ten classes.
-- uses: instructor_days
SELECT instructor, event_date, classes,
    'Instructor ' || instructor || ' con ' || classes || ' clases el ' || event_date AS detail
FROM instructor_days WHERE classes > 10
