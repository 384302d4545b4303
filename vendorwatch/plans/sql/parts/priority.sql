         CASE final_email_action WHEN 'Send Suspension Notice' THEN 1 WHEN 'Send Last Warning' THEN 2 WHEN 'Send First Warning' THEN 3 ELSE 4 END,
         (CASE WHEN defective_30d_label IN ('Alerting', 'Critical') THEN 1 ELSE 0 END
          + CASE WHEN appearance_issue_label IN ('Alerting', 'Critical') THEN 1 ELSE 0 END) DESC,
         greatest(consecutive_defective_weeks, consecutive_appearance_weeks) DESC,
         defective_rate_30d DESC, appearance_issue_rate_30d DESC,
         seller_id ASC NULLS LAST, email ASC NULLS LAST,
         date_kpi, time_period, seller_name, seller_owner_name, seller_tiering, type_of_activity,
         nb_defective_30d, consecutive_defective_weeks, defective_30d_label, defective_email_action,
         nb_appearance_issue_30d, consecutive_appearance_weeks, appearance_issue_label, appearance_email_action, week_number
