<<scored_week>>
SELECT seller_id, date_kpi, d_flag AS had_defective_issue, d_grp AS defective_group,
       a_flag AS had_appearance_issue, a_grp AS appearance_group
FROM runs
