WITH norm AS (SELECT coalesce(date_kpi, DATE '2025-06-16') AS date_kpi,
       coalesce(time_period, '') AS time_period,
       coalesce(seller_id, '') AS seller_id,
       coalesce(seller_name, '') AS seller_name,
       coalesce(seller_owner_name, '') AS seller_owner_name,
       coalesce(seller_tiering, '') AS seller_tiering,
       coalesce(type_of_activity, '') AS type_of_activity,
       coalesce(defective_rate_30d, 0.0) AS defective_rate_30d,
       coalesce(nb_defective_30d, 0) AS nb_defective_30d,
       coalesce(consecutive_defective_weeks, 0) AS consecutive_defective_weeks,
       coalesce(defective_30d_label, '') AS defective_30d_label,
       CASE WHEN coalesce(defective_email_action, '') = '' THEN 'No Action' ELSE defective_email_action END AS defective_email_action,
       coalesce(appearance_issue_rate_30d, 0.0) AS appearance_issue_rate_30d,
       coalesce(nb_appearance_issue_30d, 0) AS nb_appearance_issue_30d,
       coalesce(consecutive_appearance_weeks, 0) AS consecutive_appearance_weeks,
       coalesce(appearance_issue_label, '') AS appearance_issue_label,
       CASE WHEN coalesce(appearance_email_action, '') = '' THEN 'No Action' ELSE appearance_email_action END AS appearance_email_action,
       coalesce(week_number, '') AS week_number,
       CASE WHEN coalesce(final_email_action, '') = '' THEN 'No Action' ELSE final_email_action END AS final_email_action,
       coalesce(email, '') AS email,
       CASE WHEN defective_rate_30d IS NULL THEN '0%' ELSE printf('%.2f', CASE WHEN ((defective_rate_30d) * 100.0) * 8 = floor(((defective_rate_30d) * 100.0) * 8) THEN ((defective_rate_30d) * 100.0) + 0.001 ELSE ((defective_rate_30d) * 100.0) END) || '%' END AS defective_rate_pct,
       CASE WHEN appearance_issue_rate_30d IS NULL THEN '0%' ELSE printf('%.2f', CASE WHEN ((appearance_issue_rate_30d) * 100.0) * 8 = floor(((appearance_issue_rate_30d) * 100.0) * 8) THEN ((appearance_issue_rate_30d) * 100.0) + 0.001 ELSE ((appearance_issue_rate_30d) * 100.0) END) || '%' END AS appearance_rate_pct,
       coalesce(defective_30d_label, '') <> '' AS has_defective_issue,
       coalesce(appearance_issue_label, '') <> '' AS has_appearance_issue
