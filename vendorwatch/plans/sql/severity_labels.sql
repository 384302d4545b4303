<<scored_week>>
SELECT seller_id, d_label AS defective_30d_label, a_label AS appearance_issue_label FROM state
