<<ledger_state>>,
agg AS (
    SELECT count(*) AS sent, count(*) FILTER (WHERE opened) AS opened FROM tracking_state
    WHERE send_ts > TIMESTAMPTZ '2025-07-07 00:00:00+00' - INTERVAL 7 DAY
)
SELECT sent, opened, CASE WHEN sent = 0 THEN '0%' ELSE printf('%.2f', CASE WHEN ((opened)::DOUBLE / (sent) * 100.0) * 8 = floor(((opened)::DOUBLE / (sent) * 100.0) * 8) THEN ((opened)::DOUBLE / (sent) * 100.0) + 0.001 ELSE ((opened)::DOUBLE / (sent) * 100.0) END) || '%' END AS open_rate FROM agg
