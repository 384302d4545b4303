<<scored_week>>
SELECT s.seller_id, CASE WHEN ends_with(s.seller_id, 'AP') THEN left(s.seller_id, length(s.seller_id) - 2) ELSE s.seller_id END AS display_id, 'JP' AS market, s.date_kpi,
       dim.seller_name, dim.seller_owner_name, dim.seller_tiering, dim.type_of_activity
FROM state s LEFT JOIN dim ON dim.seller_id = s.seller_id
