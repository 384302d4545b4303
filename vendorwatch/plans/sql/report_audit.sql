WITH versions(version, all_loads, d_min, a_min) AS (VALUES ('final', true, 0.03, 0.0075)),
<<timeline>>,
steps(step, action) AS (VALUES (0, 'No Action'), (1, 'Send First Warning'), (2, 'Send Last Warning'), (3, 'Send Suspension Notice')),
edited AS (
    SELECT coalesce(date_kpi, DATE '2025-06-16') AS date_kpi, trim(coalesce(seller_id, ''), <<white_space>>) AS seller_id, max(coalesce(step, 0)) AS step
    FROM report LEFT JOIN steps ON action = final_email_action GROUP BY ALL
),
scored AS (
    SELECT date_kpi, regexp_replace(seller_id, 'AP$', '') AS seller_id, max(step) AS step FROM timeline WHERE listed GROUP BY ALL
)
SELECT date_kpi, seller_id, r.action AS report_action, c.action AS computed_action,
       CASE WHEN c.step = 0 THEN 'added' WHEN r.step = 0 THEN 'removed' ELSE 'changed' END AS difference
FROM edited FULL JOIN scored USING (date_kpi, seller_id)
JOIN steps r ON r.step = coalesce(edited.step, 0)
JOIN steps c ON c.step = coalesce(scored.step, 0)
WHERE r.step <> c.step
