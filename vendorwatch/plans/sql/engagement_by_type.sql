<<ledger_state>>,
types AS (SELECT * FROM (VALUES ('Send First Warning'), ('Send Last Warning'), ('Send Suspension Notice')) v(email_type)),
agg AS (
    SELECT ty.email_type, count(t.tracking_id) AS sent, count(t.tracking_id) FILTER (WHERE t.opened) AS opened
    FROM types ty LEFT JOIN tracking_state t ON t.email_type = ty.email_type GROUP BY ty.email_type
)
SELECT email_type, sent, opened, CASE WHEN sent = 0 THEN '0%' ELSE printf('%.2f', CASE WHEN ((opened)::DOUBLE / (sent) * 100.0) * 8 = floor(((opened)::DOUBLE / (sent) * 100.0) * 8) THEN ((opened)::DOUBLE / (sent) * 100.0) + 0.001 ELSE ((opened)::DOUBLE / (sent) * 100.0) END) || '%' END AS open_rate FROM agg
