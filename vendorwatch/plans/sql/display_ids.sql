SELECT raw_id, trim(raw_id, <<white_space>>) AS trimmed_id, CASE WHEN ends_with(trim(raw_id, <<white_space>>), 'AP') THEN left(trim(raw_id, <<white_space>>), length(trim(raw_id, <<white_space>>)) - 2) ELSE trim(raw_id, <<white_space>>) END AS display_id
FROM (SELECT DISTINCT seller_id AS raw_id FROM kpi_snapshots WHERE seller_id IS NOT NULL)
