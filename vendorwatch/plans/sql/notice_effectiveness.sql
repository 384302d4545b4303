WITH versions(version, all_loads, d_min, a_min) AS (VALUES ('final', true, 0.03, 0.0075)),
<<timeline>>,
cases AS (
    SELECT c.seller_id, c.date_kpi, c.step,
           arg_min(CASE WHEN l.d_len + l.a_len = 0 THEN 'recovered' ELSE 'escalated' END, l.date_kpi) AS outcome, min(l.date_kpi) AS decided
    FROM timeline c
    LEFT JOIN timeline l ON l.seller_id = c.seller_id AND l.date_kpi > c.date_kpi
         AND (l.d_len + l.a_len = 0 OR (l.listed AND l.step > c.step))
    WHERE c.listed AND c.step > 0
    GROUP BY ALL
)
SELECT email_type, count(seller_id) AS cases, count(*) FILTER (decided IS NOT NULL AND outcome = 'recovered') AS recovered,
       count(*) FILTER (decided IS NOT NULL AND outcome = 'escalated') AS escalated,
       count(seller_id) FILTER (decided IS NULL) AS open_cases,
       avg((decided - cases.date_kpi) / 7) FILTER (decided IS NOT NULL AND outcome = 'recovered') AS avg_weeks_to_recover
FROM (VALUES (1, 'Send First Warning'), (2, 'Send Last Warning'), (3, 'Send Suspension Notice')) types(step, email_type)
LEFT JOIN cases USING (step)
GROUP BY email_type
