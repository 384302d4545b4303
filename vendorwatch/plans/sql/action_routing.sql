<<normalized_report>>
FROM report)
SELECT final_email_action, count(*) AS report_rows,
       CASE final_email_action WHEN 'Send First Warning' THEN 'first_warning' WHEN 'Send Last Warning' THEN 'last_warning'
            WHEN 'Send Suspension Notice' THEN 'suspension' END AS notice_type,
       final_email_action IN ('Send First Warning', 'Send Last Warning', 'Send Suspension Notice') AS routable
FROM norm GROUP BY final_email_action
