raw AS (
    SELECT date_kpi, trim(seller_id, <<white_space>>) AS seller_id, loaded_at,
           coalesce(nb_defective_issue, 0) AS d, coalesce(nb_appearance_issue, 0) AS a, coalesce(nb_orderline_delivered_30d, 0) AS n
    FROM kpi_snapshots
    WHERE market = 'JP' AND isodow(date_kpi) = 1 AND date_kpi >= DATE '2025-03-10'
),
weeks AS (
    SELECT version, d_min, a_min, anchors.date_kpi AS anchor, seller_id, raw.date_kpi AS week, sum(d) AS d, sum(a) AS a, sum(n) AS n
    FROM raw
    JOIN (SELECT DISTINCT date_kpi FROM raw) anchors ON raw.date_kpi <= anchors.date_kpi
    JOIN versions ON all_loads OR loaded_at < anchors.date_kpi + INTERVAL 2 DAY
    WHERE seller_id <> ''
    GROUP BY ALL
),
flags AS (
    SELECT *, coalesce(d >= 2 AND ((2000000 * d + n) // (2 * nullif(n, 0))) / 1000000.0 > d_min, false) AS d_flag,
              coalesce(a >= 2 AND ((2000000 * a + n) // (2 * nullif(n, 0))) / 1000000.0 > a_min, false) AS a_flag
    FROM weeks
),
passes AS (
    SELECT *, coalesce(max(CASE WHEN NOT d_flag THEN week END) OVER w, DATE '1900-01-01') AS d_pass,
              coalesce(max(CASE WHEN NOT a_flag THEN week END) OVER w, DATE '1900-01-01') AS a_pass
    FROM flags WINDOW w AS (PARTITION BY version, anchor, seller_id)
),
streaks AS (
    SELECT version, anchor AS date_kpi, seller_id, count(*) FILTER (week > d_pass) AS d_len, count(*) FILTER (week > a_pass) AS a_len
    FROM passes GROUP BY version, anchor, seller_id HAVING max(week) = anchor
),
timeline AS (
    SELECT *, greatest(d_len, a_len) BETWEEN 1 AND 5 AS listed,
           CASE WHEN 5 IN (d_len, a_len) THEN 'Send Suspension Notice' WHEN 4 IN (d_len, a_len) THEN 'Send Last Warning'
                WHEN 1 IN (d_len, a_len) THEN 'Send First Warning' ELSE 'No Action' END AS action,
           CASE WHEN 5 IN (d_len, a_len) THEN 3 WHEN 4 IN (d_len, a_len) THEN 2 WHEN 1 IN (d_len, a_len) THEN 1 ELSE 0 END AS step
    FROM streaks
)
