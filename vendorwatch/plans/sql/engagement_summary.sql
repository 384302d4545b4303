<<ledger_state>>,
agg AS (
    SELECT count(*) AS total_emails, count(*) FILTER (WHERE opened) AS opened_emails,
           coalesce(sum(view_count) FILTER (WHERE opened), 0) AS total_views
    FROM tracking_state
)
SELECT total_emails, opened_emails, CASE WHEN total_emails = 0 THEN '0%' ELSE printf('%.2f', CASE WHEN ((opened_emails)::DOUBLE / (total_emails) * 100.0) * 8 = floor(((opened_emails)::DOUBLE / (total_emails) * 100.0) * 8) THEN ((opened_emails)::DOUBLE / (total_emails) * 100.0) + 0.001 ELSE ((opened_emails)::DOUBLE / (total_emails) * 100.0) END) || '%' END AS open_rate, total_views,
       CASE WHEN opened_emails = 0 THEN '0' ELSE printf('%.2f', CASE WHEN (total_views::DOUBLE / opened_emails) * 8 = floor((total_views::DOUBLE / opened_emails) * 8) THEN (total_views::DOUBLE / opened_emails) + 0.001 ELSE (total_views::DOUBLE / opened_emails) END) END AS average_views
FROM agg
