<<scored_week>>
SELECT seller_id, d_eff AS effective_defective_streak, a_eff AS effective_appearance_streak, final_action AS final_email_action
FROM state WHERE listed
