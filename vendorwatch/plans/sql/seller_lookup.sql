<<ledger_state>>,
search AS (SELECT DISTINCT seller_id AS search_id FROM routed WHERE kind = 'history'),
matched AS (
    SELECT DISTINCT search_id, email_type, send_ts, notice_seq, r FROM (
        SELECT s.search_id, n.email_type, n.send_ts, n.notice_seq,
               CASE n.email_type WHEN 'Send First Warning' THEN 1 WHEN 'Send Last Warning' THEN 2 WHEN 'Send Suspension Notice' THEN 3 ELSE 4 END AS r
        FROM search s JOIN notices n ON trim(n.seller_id, <<white_space>>) = trim(s.search_id, <<white_space>>)
        UNION ALL
        SELECT s.search_id, n.email_type, n.send_ts, n.notice_seq,
               CASE n.email_type WHEN 'Send First Warning' THEN 1 WHEN 'Send Last Warning' THEN 2 WHEN 'Send Suspension Notice' THEN 3 ELSE 4 END AS r
        FROM (SELECT search_id, try_cast(trim(search_id, <<white_space>>) AS DOUBLE) AS num FROM search
              WHERE regexp_matches(trim(search_id, <<white_space>>), '^[0-9]+(\.[0-9]+)?$')) s
        JOIN (SELECT *, try_cast(trim(seller_id, <<white_space>>) AS DOUBLE) AS num FROM notices
              WHERE regexp_matches(trim(seller_id, <<white_space>>), '^[0-9]+(\.[0-9]+)?$')) n ON n.num = s.num
    )
),
grouped AS (
    SELECT search_id, count(*) AS notice_count,
           list(struct_pack(email_type := email_type, send_ts := send_ts) ORDER BY r, notice_seq) AS matches
    FROM matched GROUP BY search_id
)
SELECT s.search_id, g.search_id IS NOT NULL AS found, coalesce(g.notice_count, 0) AS notice_count,
       coalesce(g.matches, []) AS matches
FROM search s LEFT JOIN grouped g ON g.search_id = s.search_id
