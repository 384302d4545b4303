<<ledger_state>>
SELECT * FROM notice_state
