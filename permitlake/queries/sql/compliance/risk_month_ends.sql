-- The tiers at each month's end, from all the rows dated by then.
-- uses: latest_rows
WITH months AS (
    SELECT last_day(unnest(range(DATE '2024-10-01', DATE '2026-04-01', INTERVAL 1 MONTH))) AS month_end
), people AS (
    SELECT month_end, subject_id,
        count(DISTINCT kind) FILTER (feed = 'exams' AND kind IN ('medico', 'psicologico', 'coordinacion')) = 3
            AND bool_and(passed) FILTER (feed = 'exams')
            AND bool_or(feed = 'classes' AND kind LIKE '%teoric%')
            AND bool_or(feed = 'classes' AND kind IN ('practica', 'práctica')) AS complete,
        arg_max(coalesce(licence_status = 'activa', false), event_date) FILTER (feed = 'registry') AS active,
        if(complete, if(active, 'BAJO', 'ALTO'), if(active, 'CRITICO', 'MEDIO')) AS risk_tier
    FROM months JOIN latest_rows ON event_date <= month_end GROUP BY month_end, subject_id
)
SELECT month_end, risk_tier, count(subject_id) AS subjects
FROM (SELECT month_end, unnest(['BAJO', 'MEDIO', 'ALTO', 'CRITICO']) AS risk_tier FROM months)
LEFT JOIN people USING (month_end, risk_tier) GROUP BY ALL
