-- Each person's greatest modified z-score; among tied features, the last by name.
-- uses: subject_features
WITH cells AS (
    FROM (SELECT subject_id, COLUMNS(* EXCLUDE (subject_id))::DOUBLE FROM subject_features)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (subject_id))))
), distances AS (
    SELECT *, abs(x - median(x) OVER (PARTITION BY feature)) AS distance FROM cells
), spreads AS (
    SELECT feature, if(median(distance) > 0, 1.4826 * median(distance), 1.2533 * avg(distance)) AS spread
    FROM distances GROUP BY feature
)
SELECT subject_id, coalesce(distance / nullif(spread, 0), 0) AS anomaly_score, feature AS top_feature,
    anomaly_score > 3.5 AS is_anomaly
FROM distances JOIN spreads USING (feature)
QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY anomaly_score DESC, feature DESC) = 1
