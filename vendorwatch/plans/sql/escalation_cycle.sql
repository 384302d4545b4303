WITH report AS (<<scored_weeks>> SELECT * FROM report),
ordered AS (SELECT *, row_number() OVER (PARTITION BY date_kpi ORDER BY
<<priority>>) AS report_row FROM report),
pieces AS (
    SELECT date_kpi, seller_id, final_email_action AS email_type, report_row,
           unnest(string_split(email, ',')) AS piece, generate_subscripts(string_split(email, ','), 1) AS pos
    FROM ordered WHERE final_email_action IN ('Send First Warning', 'Send Last Warning', 'Send Suspension Notice')
),
sent AS (
    SELECT *, trim(piece, <<white_space>>) AS recipient, row_number() OVER (ORDER BY date_kpi, report_row, pos) AS notice_seq
    FROM pieces WHERE <<valid_address>>
),
notices AS (
    SELECT seller_id, '' AS seller_name, recipient AS email_address, 0.0 AS defective_rate, '' AS defective_status,
           0.0 AS appearance_rate, '' AS appearance_status, 0 AS consecutive_defective_weeks, 0 AS consecutive_appearance_weeks,
           timezone('UTC', CAST(date_kpi AS TIMESTAMP)) AS send_ts, CAST(NULL AS TIMESTAMPTZ) AS response_ts,
           false AS response_received, 'Pending' AS resolution_status, '' AS notes, email_type, notice_seq
    FROM sent
),
answered AS (<<ledger_state>> SELECT * FROM notice_state),
answers AS (<<ledger_state>> SELECT target_seq, ts FROM classified WHERE outcome = 'applied'),
opened AS (
    SELECT s.date_kpi, s.report_row, min(a.ts) AS open_ts, count(*) AS views
    FROM answers a JOIN sent s ON s.notice_seq = a.target_seq GROUP BY s.date_kpi, s.report_row
)
SELECT s.date_kpi, s.seller_id, s.email_type, s.recipient, o.open_ts, o.views IS NOT NULL AS opened, coalesce(o.views, 0) AS view_count,
       a.response_ts, a.response_received, a.resolution_status
FROM sent s JOIN answered a ON a.notice_seq = s.notice_seq
LEFT JOIN opened o ON o.date_kpi = s.date_kpi AND o.report_row = s.report_row
