SELECT date_kpi, market, trim(seller_id, <<white_space>>) AS seller_id, product_line, nb_defective_issue, nb_appearance_issue,
       nb_orderline_delivered_30d, loaded_at
FROM kpi_snapshots
WHERE coalesce(trim(seller_id, <<white_space>>) <> '', false)
