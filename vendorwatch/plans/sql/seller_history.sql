<<ledger_state>>,
search AS (SELECT DISTINCT seller_id AS search_id FROM routed WHERE kind = 'history'),
msg AS (
    SELECT s.search_id, 'message' AS source,
           CAST(row_number() OVER (PARTITION BY s.search_id ORDER BY t.send_ts DESC, t.tracking_id ASC) AS INTEGER) AS position,
           t.email_type, strftime(timezone('Asia/Tokyo', t.send_ts), '%Y/%m/%d %H:%M:%S') AS send_time,
           coalesce(strftime(timezone('Asia/Tokyo', t.open_ts), '%Y/%m/%d %H:%M:%S'), 'Not opened') AS open_time, coalesce(t.view_count, 0) AS views,
           CAST(NULL AS VARCHAR) AS response_time, CAST(NULL AS VARCHAR) AS status, CAST(NULL AS VARCHAR) AS notes
    FROM search s JOIN tracking_state t ON trim(t.seller_id, <<white_space>>) = trim(s.search_id, <<white_space>>)
),
ntc AS (
    SELECT s.search_id, 'notice' AS source,
           CAST(row_number() OVER (PARTITION BY s.search_id ORDER BY n.send_ts DESC, n.notice_seq ASC) AS INTEGER) AS position,
           n.email_type, strftime(timezone('Asia/Tokyo', n.send_ts), '%Y/%m/%d %H:%M:%S') AS send_time,
           CAST(NULL AS VARCHAR) AS open_time, CAST(NULL AS BIGINT) AS views,
           coalesce(strftime(timezone('Asia/Tokyo', n.response_ts), '%Y/%m/%d %H:%M:%S'), 'No response') AS response_time,
           CASE WHEN coalesce(n.resolution_status, '') = '' THEN 'Pending' ELSE n.resolution_status END AS status,
           CASE WHEN coalesce(n.notes, '') = '' THEN 'No notes' ELSE n.notes END AS notes
    FROM search s JOIN notice_state n ON trim(n.seller_id, <<white_space>>) = trim(s.search_id, <<white_space>>)
)
SELECT * FROM msg UNION ALL SELECT * FROM ntc
