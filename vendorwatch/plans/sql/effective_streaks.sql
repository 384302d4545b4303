<<scored_week>>
SELECT seller_id, d_flag AS current_defective_status, a_flag AS current_appearance_status,
       d_hist AS historical_defective_streak, a_hist AS historical_appearance_streak,
       d_eff AS effective_defective_streak, a_eff AS effective_appearance_streak
FROM state
