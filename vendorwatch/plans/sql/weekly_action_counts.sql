<<scored_weeks>>
SELECT date_kpi, final_email_action, count(DISTINCT raw_seller_id) AS sellers, count(*) AS report_rows
FROM report GROUP BY date_kpi, final_email_action
