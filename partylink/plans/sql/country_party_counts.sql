-- Distinct raw ids per list and normalised address country; no address counts under null.
WITH p AS (
    SELECT 'left' AS list, id::VARCHAR AS raw_id, addresses FROM left_parties
    UNION ALL
    SELECT 'right', id::VARCHAR, addresses FROM right_parties
)
SELECT list, lower(trim(a.country, ' ')) AS country, count(DISTINCT raw_id) AS parties
FROM (SELECT list, raw_id, unnest(CASE WHEN len(coalesce(addresses, [])) = 0 THEN [NULL] ELSE addresses END) AS a FROM p)
GROUP BY list, lower(trim(a.country, ' '))
