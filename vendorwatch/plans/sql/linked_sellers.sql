WITH RECURSIVE pieces AS (
    SELECT trim(seller_id, <<white_space>>) AS seller_id, unnest(string_split(email, ',')) AS piece FROM contacts
), addresses AS (
    SELECT DISTINCT seller_id, translate(trim(piece, <<white_space>>), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM pieces WHERE seller_id <> '' AND <<valid_address>>
), links AS (
    SELECT DISTINCT a.seller_id, b.seller_id AS other FROM addresses a JOIN addresses b USING (address)
), reached AS (
    SELECT seller_id, other FROM links
    UNION
    SELECT r.seller_id, l.other FROM reached r JOIN links l ON l.seller_id = r.other
), groups AS (
    SELECT seller_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY seller_id HAVING count(*) > 1
), due AS (
    SELECT DISTINCT seller_id FROM (
        <<scored_weeks>>
        SELECT seller_id FROM state WHERE listed AND final_action = 'Send Suspension Notice'
    )
)
SELECT g.seller_id, group_id, group_size, d.seller_id IS NOT NULL AS suspension_due, count(d.seller_id) OVER (PARTITION BY group_id) AS group_suspensions
FROM groups g LEFT JOIN due d ON d.seller_id = g.seller_id
