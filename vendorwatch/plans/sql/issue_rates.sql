<<scored_week>>
SELECT seller_id, d_i AS nb_defective_30d, a_i AS nb_appearance_issue_30d, n AS nb_orderline_delivered_30d,
       d_rate AS defective_rate_30d, a_rate AS appearance_issue_rate_30d,
       d_flag AS current_defective_status, a_flag AS current_appearance_status
FROM state
