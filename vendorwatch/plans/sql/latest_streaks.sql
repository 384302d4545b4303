<<scored_week>>
SELECT seller_id, 'defective' AS metric, last_date AS latest_date, last_len AS latest_streak FROM d_last
UNION ALL
SELECT seller_id, 'appearance' AS metric, last_date AS latest_date, last_len AS latest_streak FROM a_last
