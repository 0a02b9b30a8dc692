-- People's normalised reported birth dates; people without any give no row.
WITH p AS (
    SELECT 'left' AS list, CASE WHEN regexp_full_match(trim(id, ' '), '[0-9]+') THEN TRY_CAST(trim(id, ' ') AS BIGINT) END AS id, type, reported_dates_of_birth FROM left_parties
    UNION ALL
    SELECT 'right', id, type, reported_dates_of_birth FROM right_parties
)
SELECT DISTINCT list, id, lower(trim(d, ' ')) AS dob
FROM (SELECT list, id, unnest(reported_dates_of_birth) AS d FROM p WHERE type = 'Individual')
