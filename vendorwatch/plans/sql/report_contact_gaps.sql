<<scored_week>>,
<<report_rows>>,
gaps AS (
    SELECT seller_id, final_email_action, count(*) AS contact_rows, count(email) AS with_email,
           count(*) FILTER (WHERE coalesce(len(list_filter(string_split(email, ','), lambda p: coalesce(regexp_matches(trim(p, <<white_space>>), '^[^@\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+@[^@\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\.[^@\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$'), false))), 0) > 0) AS with_valid
    FROM report GROUP BY seller_id, final_email_action
)
SELECT seller_id, final_email_action, CASE WHEN with_email = 0 THEN 'no_contact' ELSE 'no_valid_address' END AS reason, contact_rows
FROM gaps WHERE with_valid = 0
