-- Every record's normalised addresses; none gives one all-null row.
WITH p AS (
    SELECT 'left' AS list, CASE WHEN regexp_full_match(trim(id, ' '), '[0-9]+') THEN TRY_CAST(trim(id, ' ') AS BIGINT) END AS id, addresses FROM left_parties
    UNION ALL
    SELECT 'right', id, addresses FROM right_parties
)
SELECT DISTINCT list, id, lower(trim(a.country, ' ')) AS address_country, lower(trim(a.value, ' ')) AS address_value,
       lower(trim(a.postal_code, ' ')) AS address_postal_code
FROM (SELECT list, id, unnest(CASE WHEN len(coalesce(addresses, [])) = 0 THEN [NULL] ELSE addresses END) AS a FROM p)
