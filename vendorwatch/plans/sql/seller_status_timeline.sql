<<scored_weeks>>
SELECT a AS date_kpi, seller_id, d_eff AS effective_defective_streak, a_eff AS effective_appearance_streak,
       d_label AS defective_30d_label, a_label AS appearance_issue_label, final_action AS final_email_action, listed
FROM state
