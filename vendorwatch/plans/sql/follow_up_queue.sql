<<ledger_state>>,
<<follow_up>>
SELECT notice_seq, seller_id, email_type, follow_up_state,
       CASE WHEN NOT response_received THEN 'Mark Responded'
            WHEN coalesce(resolution_status = 'Resolved', false) THEN 'View History'
            ELSE 'Mark Resolved' END AS next_action,
       CASE WHEN NOT response_received
              THEN 'https://hooks.example/quality?action=updateResponse&sellerId=' || replace(replace(replace(replace(replace(url_encode(trim(seller_id, <<white_space>>)), '%21', '!'), '%2A', '*'), '%27', ''''), '%28', '('), '%29', ')') || '&emailType=' || replace(replace(replace(replace(replace(url_encode(email_type), '%21', '!'), '%2A', '*'), '%27', ''''), '%28', '('), '%29', ')') || '&status=In%20Progress'
            WHEN coalesce(resolution_status = 'Resolved', false)
              THEN 'https://hooks.example/quality?action=viewHistory&sellerId=' || replace(replace(replace(replace(replace(url_encode(trim(seller_id, <<white_space>>)), '%21', '!'), '%2A', '*'), '%27', ''''), '%28', '('), '%29', ')')
            ELSE 'https://hooks.example/quality?action=updateResponse&sellerId=' || replace(replace(replace(replace(replace(url_encode(trim(seller_id, <<white_space>>)), '%21', '!'), '%2A', '*'), '%27', ''''), '%28', '('), '%29', ')') || '&emailType=' || replace(replace(replace(replace(replace(url_encode(email_type), '%21', '!'), '%2A', '*'), '%27', ''''), '%28', '('), '%29', ')') || '&status=Resolved'
       END AS next_url
FROM follow
