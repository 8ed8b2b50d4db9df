-- Each person's newest registry update and its age.
-- uses: registry_updates
SELECT *, (DATE '2026-04-01' - event_date)::INTEGER AS days_since_update
FROM registry_updates QUALIFY event_date = max(event_date) OVER (PARTITION BY subject_id)
