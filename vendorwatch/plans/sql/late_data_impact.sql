WITH versions(version, all_loads, d_min, a_min) AS (VALUES ('final', true, 0.03, 0.0075), ('known', false, 0.03, 0.0075)),
<<timeline>>,
sides AS (
    SELECT date_kpi, seller_id,
           coalesce(max(action) FILTER (version = 'known' AND listed), 'No Action') AS known_action,
           coalesce(max(action) FILTER (version = 'final' AND listed), 'No Action') AS final_action
    FROM timeline GROUP BY date_kpi, seller_id
)
SELECT *, CASE WHEN known_action = 'No Action' THEN 'missed' WHEN final_action = 'No Action' THEN 'unfounded' ELSE 'changed' END AS impact
FROM sides WHERE known_action <> final_action
