-- Every record's normalised nationalities; none gives one null row.
WITH p AS (
    SELECT 'left' AS list, CASE WHEN regexp_full_match(trim(id, ' '), '[0-9]+') THEN TRY_CAST(trim(id, ' ') AS BIGINT) END AS id, nationality FROM left_parties
    UNION ALL
    SELECT 'right', id, nationality FROM right_parties
)
SELECT DISTINCT list, id, lower(trim(n, ' ')) AS nationality
FROM (SELECT list, id, unnest(CASE WHEN len(coalesce(nationality, [])) = 0 THEN [NULL] ELSE nationality END) AS n FROM p)
