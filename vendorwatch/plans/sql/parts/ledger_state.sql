WITH events AS (SELECT DISTINCT seq, ts, query FROM requests),
split AS (SELECT seq, ts, string_split(query, '&') AS pieces FROM events),
firsts AS (
    SELECT seq, ts, list_filter(pieces, lambda p: CASE WHEN strpos(p, '=') > 0 THEN p[1:strpos(p, '=') - 1] ELSE p END = 'action')[1] AS fp_action, list_filter(pieces, lambda p: CASE WHEN strpos(p, '=') > 0 THEN p[1:strpos(p, '=') - 1] ELSE p END = 'id')[1] AS fp_id, list_filter(pieces, lambda p: CASE WHEN strpos(p, '=') > 0 THEN p[1:strpos(p, '=') - 1] ELSE p END = 'sellerId')[1] AS fp_sid, list_filter(pieces, lambda p: CASE WHEN strpos(p, '=') > 0 THEN p[1:strpos(p, '=') - 1] ELSE p END = 'emailType')[1] AS fp_etype, list_filter(pieces, lambda p: CASE WHEN strpos(p, '=') > 0 THEN p[1:strpos(p, '=') - 1] ELSE p END = 'status')[1] AS fp_status, list_filter(pieces, lambda p: CASE WHEN strpos(p, '=') > 0 THEN p[1:strpos(p, '=') - 1] ELSE p END = 'notes')[1] AS fp_notes FROM split
),
raws AS (
    SELECT seq, ts, CASE WHEN fp_action IS NULL THEN NULL ELSE CASE WHEN strpos(fp_action, '=') > 0 THEN fp_action[strpos(fp_action, '=') + 1:] ELSE '' END END AS raw_action, CASE WHEN fp_id IS NULL THEN NULL ELSE CASE WHEN strpos(fp_id, '=') > 0 THEN fp_id[strpos(fp_id, '=') + 1:] ELSE '' END END AS raw_id, CASE WHEN fp_sid IS NULL THEN NULL ELSE CASE WHEN strpos(fp_sid, '=') > 0 THEN fp_sid[strpos(fp_sid, '=') + 1:] ELSE '' END END AS raw_sid, CASE WHEN fp_etype IS NULL THEN NULL ELSE CASE WHEN strpos(fp_etype, '=') > 0 THEN fp_etype[strpos(fp_etype, '=') + 1:] ELSE '' END END AS raw_etype, CASE WHEN fp_status IS NULL THEN NULL ELSE CASE WHEN strpos(fp_status, '=') > 0 THEN fp_status[strpos(fp_status, '=') + 1:] ELSE '' END END AS raw_status, CASE WHEN fp_notes IS NULL THEN NULL ELSE CASE WHEN strpos(fp_notes, '=') > 0 THEN fp_notes[strpos(fp_notes, '=') + 1:] ELSE '' END END AS raw_notes FROM firsts
),
vals AS (
    SELECT seq, ts, nullif(CASE WHEN regexp_matches(replace(raw_action, '+', ' '), '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)') THEN NULL ELSE try(url_decode(replace(raw_action, '+', ' '))) END, '') AS v_action, nullif(CASE WHEN regexp_matches(replace(raw_id, '+', ' '), '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)') THEN NULL ELSE try(url_decode(replace(raw_id, '+', ' '))) END, '') AS v_id, nullif(CASE WHEN regexp_matches(replace(raw_sid, '+', ' '), '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)') THEN NULL ELSE try(url_decode(replace(raw_sid, '+', ' '))) END, '') AS v_sid, nullif(CASE WHEN regexp_matches(replace(raw_etype, '+', ' '), '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)') THEN NULL ELSE try(url_decode(replace(raw_etype, '+', ' '))) END, '') AS v_etype, nullif(CASE WHEN regexp_matches(replace(raw_status, '+', ' '), '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)') THEN NULL ELSE try(url_decode(replace(raw_status, '+', ' '))) END, '') AS v_status, nullif(CASE WHEN regexp_matches(replace(raw_notes, '+', ' '), '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)') THEN NULL ELSE try(url_decode(replace(raw_notes, '+', ' '))) END, '') AS v_notes FROM raws
),
kinds AS (
    SELECT *, CASE WHEN v_action = 'open' AND v_id IS NOT NULL THEN 'open'
                   WHEN v_action = 'updateResponse' AND v_sid IS NOT NULL AND v_etype IS NOT NULL THEN 'update'
                   WHEN v_action = 'updateResponse' THEN 'update_error'
                   WHEN v_action = 'viewHistory' AND v_sid IS NOT NULL THEN 'history'
                   ELSE 'unrecognised' END AS kind
    FROM vals
),
routed AS (
    SELECT seq, ts, kind,
           CASE WHEN kind = 'open' THEN v_id END AS tracking_id,
           CASE WHEN kind IN ('update', 'history') THEN v_sid END AS seller_id,
           CASE WHEN kind = 'update' THEN v_etype END AS email_type,
           CASE WHEN kind = 'update' THEN coalesce(v_status, 'Resolved') END AS status,
           CASE WHEN kind = 'update' THEN coalesce(v_notes, 'Updated by link at ' || strftime(timezone('Asia/Tokyo', ts), '%Y/%m/%d %H:%M:%S')) END AS notes
    FROM kinds
),
open_agg AS (
    SELECT tracking_id, count(*) AS n, min(ts) AS first_ts FROM routed WHERE kind = 'open' GROUP BY tracking_id
),
tracking_state AS (
    SELECT t.tracking_id, t.email_address, t.seller_id, t.email_type, t.send_ts,
           CASE WHEN coalesce(a.n, 0) > 0 AND NOT t.opened THEN a.first_ts ELSE t.open_ts END AS open_ts,
           t.opened OR coalesce(a.n, 0) > 0 AS opened,
           CASE WHEN coalesce(a.n, 0) > 0 AND NOT t.opened THEN a.n
                WHEN coalesce(a.n, 0) > 0 THEN t.view_count + a.n ELSE t.view_count END AS view_count
    FROM tracking t LEFT JOIN open_agg a ON a.tracking_id = t.tracking_id
),
updates AS (SELECT seq, ts, seller_id, email_type, status, notes FROM routed WHERE kind = 'update'),
cand AS (
    SELECT DISTINCT seq, notice_seq, send_ts FROM (
        SELECT u.seq, n.notice_seq, n.send_ts
        FROM updates u JOIN notices n ON n.email_type = u.email_type AND trim(n.seller_id, <<white_space>>) = trim(u.seller_id, <<white_space>>)
        UNION ALL
        SELECT u.seq, n.notice_seq, n.send_ts
        FROM (SELECT *, try_cast(trim(seller_id, <<white_space>>) AS DOUBLE) AS num FROM updates WHERE regexp_matches(trim(seller_id, <<white_space>>), '^[0-9]+(\\.[0-9]+)?$')) u
        JOIN (SELECT *, try_cast(trim(seller_id, <<white_space>>) AS DOUBLE) AS num FROM notices WHERE regexp_matches(trim(seller_id, <<white_space>>), '^[0-9]+(\\.[0-9]+)?$')) n
          ON n.email_type = u.email_type AND n.num = u.num
    )
),
target AS (SELECT seq, min(notice_seq) AS target_seq, arg_min(send_ts, notice_seq) AS target_send FROM cand GROUP BY seq),
classified AS (
    SELECT u.*, t.target_seq, t.target_send,
           CASE WHEN u.email_type NOT IN ('Send First Warning', 'Send Last Warning', 'Send Suspension Notice') THEN 'unknown_type'
                WHEN t.target_seq IS NULL THEN 'no_match'
                WHEN u.ts < t.target_send THEN 'before_send'
                ELSE 'applied' END AS outcome
    FROM updates u LEFT JOIN target t ON t.seq = u.seq
),
winner AS (
    SELECT * FROM (
        SELECT target_seq, ts, seq, status, notes,
               row_number() OVER (PARTITION BY target_seq ORDER BY ts DESC, seq DESC) AS rn
        FROM classified WHERE outcome = 'applied'
    ) WHERE rn = 1
),
latest_notes AS (
    SELECT target_seq, arg_max(notes, struct_pack(ts := ts, seq := seq)) AS notes
    FROM classified WHERE outcome = 'applied' AND trim(notes, <<white_space>>) <> '' GROUP BY target_seq
),
notice_state AS (
    SELECT n.seller_id, n.seller_name, n.email_address, n.defective_rate, n.defective_status, n.appearance_rate,
           n.appearance_status, n.consecutive_defective_weeks, n.consecutive_appearance_weeks, n.send_ts,
           CASE WHEN w.ts IS NOT NULL THEN w.ts ELSE n.response_ts END AS response_ts,
           CASE WHEN w.ts IS NOT NULL THEN true ELSE n.response_received END AS response_received,
           CASE WHEN w.ts IS NOT NULL THEN w.status ELSE n.resolution_status END AS resolution_status,
           coalesce(l.notes, n.notes) AS notes,
           n.email_type, n.notice_seq
    FROM notices n LEFT JOIN winner w ON w.target_seq = n.notice_seq LEFT JOIN latest_notes l ON l.target_seq = n.notice_seq
)
