WITH sums AS (
    SELECT trim(seller_id, <<white_space>>) AS seller_id, product_line, sum(coalesce(nb_defective_issue, 0)) AS d,
           sum(coalesce(nb_appearance_issue, 0)) AS a, sum(coalesce(nb_orderline_delivered_30d, 0)) AS n
    FROM kpi_snapshots WHERE market = 'JP' AND date_kpi = DATE '2025-06-16' GROUP BY ALL
),
lines AS (
    SELECT seller_id, 'defective' AS metric, 0.03 AS least, product_line, d AS issues, n AS delivered FROM sums WHERE seller_id <> ''
    UNION ALL SELECT seller_id, 'appearance', 0.0075, product_line, a, n FROM sums WHERE seller_id <> ''
),
totals AS (
    SELECT *, sum(issues) OVER w AS i, sum(delivered) OVER w AS n FROM lines WINDOW w AS (PARTITION BY seller_id, metric)
)
SELECT seller_id, metric, product_line, CAST(issues AS BIGINT) AS issues, CAST(delivered AS BIGINT) AS delivered,
       CAST(((2000000 * issues + delivered) // (2 * nullif(delivered, 0))) / 1000000.0 AS DOUBLE) AS line_rate,
       CAST(issues AS DOUBLE) / i AS issue_share,
       NOT coalesce(i - issues >= 2 AND ((2000000 * (i - issues) + n - delivered) // (2 * nullif(n - delivered, 0))) / 1000000.0 > least, false) AS passes_without
FROM totals WHERE i >= 2 AND ((2000000 * i + n) // (2 * nullif(n, 0))) / 1000000.0 > least
