WITH queued AS (
    SELECT DISTINCT trim(seller_id, <<white_space>>) AS seller_id, queued_ts,
           translate(trim(recipient, <<white_space>>), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM outbox
),
valid AS (
    SELECT * FROM queued
    WHERE len(string_split(address, '@')) = 2 AND split_part(address, '@', 1) <> ''
      AND regexp_matches(split_part(address, '@', 2), '.\..') AND address = translate(address, <<white_space>>, '')
),
lists AS (SELECT seller_id, queued_ts, string_agg(address, ',' ORDER BY address) AS list FROM valid GROUP BY ALL),
changes AS (SELECT *, list <> lag(list) OVER (PARTITION BY seller_id ORDER BY queued_ts) AS changed FROM lists)
SELECT seller_id, count(*) AS runs,
       (SELECT count(DISTINCT address) FROM valid v WHERE v.seller_id IS NOT DISTINCT FROM changes.seller_id) AS recipients,
       count(*) FILTER (changed) AS list_changes, max(queued_ts) FILTER (changed) AS last_change_ts
FROM changes GROUP BY seller_id
