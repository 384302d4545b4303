WITH versions(version, all_loads, d_min, a_min) AS (VALUES ('final', true, 0.03, 0.0075)),
<<timeline>>,
suspended AS (
    SELECT trim(seller_id, <<white_space>>) AS shown_as, min(send_ts) AS first_suspension_ts
    FROM notices WHERE email_type = 'Send Suspension Notice' GROUP BY shown_as
)
SELECT seller_id, first_suspension_ts, min(date_kpi) AS failed_again_on, count(*) AS new_runs
FROM timeline JOIN suspended ON shown_as = regexp_replace(seller_id, 'AP$', '')
WHERE 1 IN (d_len, a_len) AND CAST(date_kpi AS TIMESTAMP) > first_suspension_ts
GROUP BY seller_id, first_suspension_ts
