-- The silver classes and exams as one table.
-- uses: silver_classes, silver_exams
SELECT * FROM silver_classes UNION ALL BY NAME SELECT * FROM silver_exams
