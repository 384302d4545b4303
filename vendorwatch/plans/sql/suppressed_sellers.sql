<<scored_week>>
SELECT seller_id, CASE WHEN ends_with(seller_id, 'AP') THEN left(seller_id, length(seller_id) - 2) ELSE seller_id END AS display_id, d_eff AS effective_defective_streak, a_eff AS effective_appearance_streak,
       final_action AS final_email_action
FROM state WHERE suppressed
