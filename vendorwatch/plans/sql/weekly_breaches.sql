<<scored_week>>
SELECT seller_id, date_kpi, d_i AS nb_defective, a_i AS nb_appearance, n AS nb_delivered,
       d_rate AS defective_rate, a_rate AS appearance_rate, d_flag AS had_defective_issue, a_flag AS had_appearance_issue
FROM hist
