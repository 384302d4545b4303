WITH raw AS (
    SELECT date_kpi, trim(seller_id, <<white_space>>) AS seller_id,
           coalesce(nb_defective_issue, 0) AS d_i, coalesce(nb_appearance_issue, 0) AS a_i,
           coalesce(nb_orderline_delivered_30d, 0) AS n
    FROM kpi_snapshots
    WHERE market = 'JP' AND isodow(date_kpi) = 1 AND date_kpi >= DATE '2025-03-10' AND date_kpi <= DATE '2025-06-16'
),
sums AS (
    SELECT seller_id, date_kpi, sum(d_i) AS d_i, sum(a_i) AS a_i, sum(n) AS n
    FROM raw WHERE seller_id IS NOT NULL AND seller_id <> ''
    GROUP BY seller_id, date_kpi
),
rates AS (
    SELECT *,
           CASE WHEN n <> 0 THEN ((2000000 * d_i + n) // (2 * n)) / 1000000.0 END AS d_rate,
           CASE WHEN n <> 0 THEN ((2000000 * a_i + n) // (2 * n)) / 1000000.0 END AS a_rate
    FROM sums
),
scored AS (
    SELECT *, coalesce(d_i >= 2 AND d_rate > 0.03, false) AS d_flag,
              coalesce(a_i >= 2 AND a_rate > 0.0075, false) AS a_flag
    FROM rates
),
anchors AS (SELECT DATE '2025-06-16' AS a),
hist AS (
    SELECT an.a, s.* FROM anchors an JOIN scored s ON s.date_kpi <= an.a
),
runs AS (
    SELECT *,
      sum(CASE WHEN d_flag THEN 0 ELSE 1 END) OVER (PARTITION BY a, seller_id ORDER BY date_kpi ROWS UNBOUNDED PRECEDING) AS d_grp,
      sum(CASE WHEN a_flag THEN 0 ELSE 1 END) OVER (PARTITION BY a, seller_id ORDER BY date_kpi ROWS UNBOUNDED PRECEDING) AS a_grp
    FROM hist
),
d_str AS (
    SELECT a, seller_id, date_kpi, d_grp AS grp,
           row_number() OVER (PARTITION BY a, seller_id, d_grp ORDER BY date_kpi) AS len
    FROM runs WHERE d_flag
),
a_str AS (
    SELECT a, seller_id, date_kpi, a_grp AS grp,
           row_number() OVER (PARTITION BY a, seller_id, a_grp ORDER BY date_kpi) AS len
    FROM runs WHERE a_flag
),
d_last AS (SELECT a, seller_id, max(date_kpi) AS last_date, arg_max(len, date_kpi) AS last_len FROM d_str GROUP BY a, seller_id),
a_last AS (SELECT a, seller_id, max(date_kpi) AS last_date, arg_max(len, date_kpi) AS last_len FROM a_str GROUP BY a, seller_id),
cur AS (
    SELECT s.*, an.a FROM anchors an JOIN scored s ON s.date_kpi = an.a
),
streaks AS (
    SELECT c.*,
           coalesce(dl.last_len, 0) AS d_hist, coalesce(al.last_len, 0) AS a_hist,
           CASE WHEN c.d_flag THEN coalesce(dl.last_len, 1) ELSE 0 END AS d_eff,
           CASE WHEN c.a_flag THEN coalesce(al.last_len, 1) ELSE 0 END AS a_eff
    FROM cur c
    LEFT JOIN d_last dl ON dl.a = c.a AND dl.seller_id = c.seller_id
    LEFT JOIN a_last al ON al.a = c.a AND al.seller_id = c.seller_id
),
acted AS (
    SELECT *,
      CASE d_eff WHEN 1 THEN 'Send First Warning' WHEN 4 THEN 'Send Last Warning' WHEN 5 THEN 'Send Suspension Notice' ELSE 'No Action' END AS d_action,
      CASE a_eff WHEN 1 THEN 'Send First Warning' WHEN 4 THEN 'Send Last Warning' WHEN 5 THEN 'Send Suspension Notice' ELSE 'No Action' END AS a_action,
      CASE WHEN d_flag AND coalesce(d_rate, 0) > 0.04 THEN 'Critical' WHEN d_flag THEN 'Alerting' WHEN d_hist > 0 THEN 'Historical' ELSE '' END AS d_label,
      CASE WHEN a_flag AND coalesce(a_rate, 0) > 0.01 THEN 'Critical' WHEN a_flag THEN 'Alerting' WHEN a_hist > 0 THEN 'Historical' ELSE '' END AS a_label
    FROM streaks
),
state AS (
    SELECT *,
      CASE least(CASE d_action WHEN 'Send Suspension Notice' THEN 1 WHEN 'Send Last Warning' THEN 2 WHEN 'Send First Warning' THEN 3 ELSE 4 END,
                 CASE a_action WHEN 'Send Suspension Notice' THEN 1 WHEN 'Send Last Warning' THEN 2 WHEN 'Send First Warning' THEN 3 ELSE 4 END)
        WHEN 1 THEN 'Send Suspension Notice' WHEN 2 THEN 'Send Last Warning' WHEN 3 THEN 'Send First Warning' ELSE 'No Action' END AS final_action,
      greatest(d_eff, a_eff) BETWEEN 1 AND 5 AS listed,
      greatest(d_eff, a_eff) > 5 AS suppressed
    FROM acted
),
dim AS (
    SELECT seller_id, seller_name, seller_owner_name, seller_tiering, type_of_activity FROM (
        SELECT trim(seller_id, <<white_space>>) AS seller_id, seller_name, seller_owner_name, seller_tiering, type_of_activity,
               row_number() OVER (PARTITION BY trim(seller_id, <<white_space>>)
                                  ORDER BY seller_name ASC NULLS LAST, seller_owner_name ASC NULLS LAST,
                                           seller_tiering ASC NULLS LAST, type_of_activity ASC NULLS LAST) AS rn
        FROM sellers WHERE market = 'JP'
    ) WHERE rn = 1
)
