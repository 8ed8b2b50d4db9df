-- The open alerts for overloaded instructors.
-- uses: instructor_days
SELECT * FROM instructor_days WHERE classes > 10
