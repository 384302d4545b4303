<<scored_weeks>>
SELECT date_kpi, time_period, seller_id, seller_name, seller_owner_name, seller_tiering, type_of_activity, defective_rate_30d, nb_defective_30d, consecutive_defective_weeks, defective_30d_label, defective_email_action, appearance_issue_rate_30d, nb_appearance_issue_30d, consecutive_appearance_weeks, appearance_issue_label, appearance_email_action, week_number, final_email_action, email FROM report
