<<ledger_state>>,
<<follow_up>>
SELECT email_type, follow_up_state, count(*) AS notices, count(DISTINCT trim(seller_id, <<white_space>>)) AS sellers, min(send_ts) AS oldest_send_ts
FROM follow GROUP BY email_type, follow_up_state
