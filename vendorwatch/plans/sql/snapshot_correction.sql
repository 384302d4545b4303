WITH loads AS (
    SELECT *, row_number() OVER (
        PARTITION BY date_kpi, market, trim(seller_id, <<white_space>>), product_line
        ORDER BY loaded_at DESC, nb_defective_issue DESC NULLS LAST, nb_appearance_issue DESC NULLS LAST, nb_orderline_delivered_30d DESC NULLS LAST
    ) AS place
    FROM kpi_snapshots
),
summed AS (
    WITH versions(version, all_loads, d_min, a_min) AS (VALUES (1, true, 0.03, 0.0075)),
    <<timeline>>
    SELECT date_kpi, seller_id, CASE WHEN listed THEN action ELSE 'No Action' END AS summed_action FROM timeline
),
corrected AS (
    WITH kpi_snapshots AS (SELECT * FROM loads WHERE place = 1),
    versions(version, all_loads, d_min, a_min) AS (VALUES (1, true, 0.03, 0.0075)),
    <<timeline>>
    SELECT date_kpi, seller_id, CASE WHEN listed THEN action ELSE 'No Action' END AS corrected_action FROM timeline
)
SELECT *, CASE WHEN corrected_action = 'No Action' THEN 'unfounded' WHEN summed_action = 'No Action' THEN 'missed' ELSE 'changed' END AS impact
FROM summed JOIN corrected USING (date_kpi, seller_id) WHERE summed_action <> corrected_action
