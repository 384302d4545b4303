<<ledger_state>>,
types AS (SELECT * FROM (VALUES ('Send First Warning'), ('Send Last Warning'), ('Send Suspension Notice')) v(email_type)),
m AS (SELECT email_type, count(*) AS messages, count(*) FILTER (WHERE opened) AS opened FROM tracking_state GROUP BY email_type),
n AS (SELECT email_type, count(*) AS notices, count(*) FILTER (WHERE response_received) AS responded,
             count(*) FILTER (WHERE resolution_status = 'Resolved') AS resolved FROM notice_state GROUP BY email_type)
SELECT ty.email_type, coalesce(m.messages, 0) AS messages, coalesce(m.opened, 0) AS opened, coalesce(n.notices, 0) AS notices,
       coalesce(n.responded, 0) AS responded, coalesce(n.resolved, 0) AS resolved
FROM types ty LEFT JOIN m ON m.email_type = ty.email_type LEFT JOIN n ON n.email_type = ty.email_type
