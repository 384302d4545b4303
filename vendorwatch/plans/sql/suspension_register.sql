<<ledger_state>>,
settled AS (
    SELECT trim(seller_id, <<white_space>>) AS id, ts FROM routed
    WHERE kind = 'update' AND email_type = 'Send Suspension Notice' AND status = 'Resolved'
    UNION ALL
    SELECT trim(seller_id, <<white_space>>), response_ts FROM notices
    WHERE email_type = 'Send Suspension Notice' AND response_received AND resolution_status = 'Resolved'
),
sent AS (SELECT DISTINCT trim(seller_id, <<white_space>>) AS id, send_ts FROM notices WHERE email_type = 'Send Suspension Notice'),
starts AS (
    SELECT id, send_ts + INTERVAL 48 HOUR AS start FROM sent
    WHERE NOT EXISTS (
        SELECT 1 FROM settled s
        WHERE s.ts BETWEEN sent.send_ts AND sent.send_ts + INTERVAL 48 HOUR
          AND (s.id = sent.id OR (regexp_matches(s.id, '^[0-9]+(\.[0-9]+)?$') AND regexp_matches(sent.id, '^[0-9]+(\.[0-9]+)?$')
                                  AND try_cast(s.id AS DOUBLE) = try_cast(sent.id AS DOUBLE)))
    )
),
marked AS (SELECT *, coalesce(start - lag(start) OVER (PARTITION BY id ORDER BY start) > INTERVAL 30 DAY, true) AS new FROM starts),
numbered AS (SELECT *, count(*) FILTER (new) OVER (PARTITION BY id ORDER BY start) AS number FROM marked)
SELECT id AS seller_id, min(start) AS suspended_from, max(start) + INTERVAL 30 DAY AS earliest_return FROM numbered GROUP BY id, number
