<<ledger_state>>
SELECT tracking_id, email_address, seller_id, email_type, coalesce(strftime(timezone('Asia/Tokyo', send_ts), '%Y/%m/%d %H:%M:%S'), '') AS send_date,
       coalesce(strftime(timezone('Asia/Tokyo', open_ts), '%Y/%m/%d %H:%M:%S'), '') AS open_date, CASE WHEN opened THEN 'Yes' ELSE 'No' END AS opened, view_count AS views
FROM tracking_state
