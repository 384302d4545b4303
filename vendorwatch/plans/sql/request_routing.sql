<<ledger_state>>
SELECT seq, ts, kind, tracking_id, seller_id, email_type, status, notes FROM routed
