<<scored_week>>
SELECT seller_id, d_action AS defective_email_action, a_action AS appearance_email_action, final_action AS final_email_action
FROM state
