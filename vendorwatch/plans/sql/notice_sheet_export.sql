<<ledger_state>>,
<<follow_up>>
SELECT notice_seq, seller_id, seller_name, email_address, email_type, coalesce(strftime(timezone('Asia/Tokyo', send_ts), '%Y/%m/%d %H:%M:%S'), '') AS send_date,
       coalesce(strftime(timezone('Asia/Tokyo', response_ts), '%Y/%m/%d %H:%M:%S'), '') AS response_date, CASE WHEN response_received THEN 'Yes' ELSE 'No' END AS response_received,
       coalesce(resolution_status, '') AS resolution_status, coalesce(notes, '') AS notes, follow_up_state AS follow_up
FROM follow
