-- Every record's normalised identity numbers; none gives one null row.
WITH p AS (
    SELECT 'left' AS list, CASE WHEN regexp_full_match(trim(id, ' '), '[0-9]+') THEN TRY_CAST(trim(id, ' ') AS BIGINT) END AS id, id_numbers FROM left_parties
    UNION ALL
    SELECT 'right', id, id_numbers FROM right_parties
)
SELECT DISTINCT list, id, lower(trim(n.comment, ' ')) AS id_number_comment, lower(trim(n.value, ' ')) AS id_number_value
FROM (SELECT list, id, unnest(CASE WHEN len(coalesce(id_numbers, [])) = 0 THEN [NULL] ELSE id_numbers END) AS n FROM p)
