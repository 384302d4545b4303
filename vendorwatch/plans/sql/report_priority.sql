<<scored_week>>,
<<report_rows>>
SELECT CAST(row_number() OVER (ORDER BY
<<priority>>) AS INTEGER) AS position,
       seller_id, email, final_email_action
FROM report
