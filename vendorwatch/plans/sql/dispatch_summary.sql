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
ready AS (SELECT * FROM outcomes WHERE outcome = 'ready')
SELECT count(*) AS processed,
       count(*) FILTER (WHERE outcome = 'ready') AS sent,
       count(*) FILTER (WHERE outcome = 'ready' AND final_email_action = 'Send First Warning') AS first_warnings,
       count(*) FILTER (WHERE outcome = 'ready' AND final_email_action = 'Send Last Warning') AS last_warnings,
       count(*) FILTER (WHERE outcome = 'ready' AND final_email_action = 'Send Suspension Notice') AS suspensions,
       count(*) FILTER (WHERE outcome = 'error') AS errors,
       count(*) FILTER (WHERE outcome = 'missing_email') AS missing_email
FROM outcomes
