WITH versions(version, all_loads, d_min, a_min) AS (
    VALUES (1, true, 0.03, 0.0075), (2, true, 0.03, 0.01), (3, true, 0.04, 0.0075), (4, true, 0.04, 0.01)
),
<<timeline>>
SELECT CAST(d_min AS DOUBLE) AS defective_threshold, CAST(a_min AS DOUBLE) AS appearance_threshold, actions.action AS final_email_action,
       count(seller_id) AS listed_rows, count(DISTINCT seller_id) AS sellers
FROM versions
CROSS JOIN (VALUES ('No Action'), ('Send First Warning'), ('Send Last Warning'), ('Send Suspension Notice')) actions(action)
LEFT JOIN timeline ON timeline.version = versions.version AND timeline.action = actions.action AND listed
GROUP BY ALL
