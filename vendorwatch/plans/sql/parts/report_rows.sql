contact AS (SELECT trim(seller_id, <<white_space>>) AS seller_id, email FROM contacts),
report AS (
    SELECT s.a AS date_kpi,
           strftime(s.a - INTERVAL 7 DAY, '%Y-%m-%d') || ' to ' || strftime(s.a - INTERVAL 1 DAY, '%Y-%m-%d') AS time_period,
           CASE WHEN ends_with(s.seller_id, 'AP') THEN left(s.seller_id, length(s.seller_id) - 2) ELSE s.seller_id END AS seller_id,
           dim.seller_name, dim.seller_owner_name, dim.seller_tiering, dim.type_of_activity,
           coalesce(s.d_rate, 0.0) AS defective_rate_30d, s.d_i AS nb_defective_30d, s.d_eff AS consecutive_defective_weeks,
           s.d_label AS defective_30d_label, s.d_action AS defective_email_action,
           coalesce(s.a_rate, 0.0) AS appearance_issue_rate_30d, s.a_i AS nb_appearance_issue_30d, s.a_eff AS consecutive_appearance_weeks,
           s.a_label AS appearance_issue_label, s.a_action AS appearance_email_action,
           'Week ' || CAST(datediff('day', DATE '2025-03-10', s.a) // 7 + 1 AS VARCHAR) AS week_number,
           s.final_action AS final_email_action, contact.email,
           s.seller_id AS raw_seller_id
    FROM state s
    LEFT JOIN dim ON dim.seller_id = s.seller_id
    LEFT JOIN contact ON contact.seller_id = s.seller_id
    WHERE s.listed
)
