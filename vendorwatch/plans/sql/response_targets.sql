<<ledger_state>>
SELECT seq, CASE WHEN outcome = 'applied' THEN target_seq END AS target_notice_seq, outcome FROM classified
