<<ledger_state>>
SELECT tracking_id, count(*) AS opens, min(ts) AS first_ts, max(ts) AS last_ts
FROM routed WHERE kind = 'open' AND tracking_id NOT IN (SELECT tracking_id FROM tracking)
GROUP BY tracking_id
