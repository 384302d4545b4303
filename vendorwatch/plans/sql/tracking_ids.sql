<<normalized_report>>
FROM report),
triaged AS (
    SELECT *, CAST(coalesce(len(list_filter(string_split(email, ','), lambda p: coalesce(regexp_matches(trim(p, <<white_space>>), '^[^@\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+@[^@\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\.[^@\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$'), false))), 0) AS INTEGER) AS valid_recipients FROM norm
),
outcomes AS (
    SELECT *, CASE WHEN email = '' THEN 'missing_email'
                   WHEN final_email_action = 'No Action' THEN 'no_action'
                   WHEN final_email_action NOT IN ('Send First Warning', 'Send Last Warning', 'Send Suspension Notice') OR valid_recipients = 0 THEN 'error'
                   ELSE 'ready' END AS outcome
    FROM triaged
),
ready AS (SELECT * FROM outcomes WHERE outcome = 'ready'),
messages AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY date_kpi, seller_id, final_email_action, email) - 1 AS INTEGER) AS dup_ordinal
    FROM outcomes WHERE email <> '' AND final_email_action IN ('Send First Warning', 'Send Last Warning', 'Send Suspension Notice')
),
ided AS (
    SELECT *, sha256(to_json(struct_pack(salt := 'vendorwatch', date_kpi := CAST(date_kpi AS VARCHAR), seller_id := seller_id,
                                         final_email_action := final_email_action, email := email, dup_ordinal := dup_ordinal))) AS tracking_id
    FROM messages
)
SELECT date_kpi, seller_id, final_email_action, email, dup_ordinal, tracking_id FROM ided
