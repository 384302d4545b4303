WITH pieces AS (
    SELECT trim(seller_id, <<white_space>>) AS seller_id,
           unnest(string_split(email, ',')) AS piece, generate_subscripts(string_split(email, ','), 1) AS pos
    FROM contacts
)
SELECT seller_id, CAST(pos - 1 AS INTEGER) AS position, trim(piece, <<white_space>>) AS address, <<valid_address>> AS is_valid
FROM pieces
