WITH a AS (
    SELECT final_email_action AS act, email,
           final_email_action IS NOT NULL AND final_email_action <> '' AND final_email_action <> 'No Action' AS actionable
    FROM report
)
SELECT count(*) FILTER (WHERE actionable) AS actionable,
       count(*) FILTER (WHERE actionable AND act = 'Send First Warning') AS first_warnings,
       count(*) FILTER (WHERE actionable AND act = 'Send Last Warning') AS last_warnings,
       count(*) FILTER (WHERE actionable AND act = 'Send Suspension Notice') AS suspensions,
       count(*) FILTER (WHERE actionable AND email IS NOT NULL AND email <> '') AS with_email,
       count(*) FILTER (WHERE actionable) - count(*) FILTER (WHERE actionable AND email IS NOT NULL AND email <> '') AS without_email
FROM a
