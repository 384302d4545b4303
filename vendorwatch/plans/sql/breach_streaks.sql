<<scored_week>>
SELECT seller_id, 'defective' AS metric, date_kpi, grp AS run_id, len AS streak_length FROM d_str
UNION ALL
SELECT seller_id, 'appearance' AS metric, date_kpi, grp AS run_id, len AS streak_length FROM a_str
