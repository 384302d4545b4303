<<scored_week>>
SELECT seller_id, date_kpi, CAST(row_number() OVER (PARTITION BY seller_id ORDER BY date_kpi) AS INTEGER) AS week_num_relative
FROM hist
