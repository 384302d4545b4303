<<ledger_state>>
SELECT * FROM tracking_state
