-- Date strings per list and length after removing repeated records; missing arrays count as one null string.
WITH p AS (
    SELECT DISTINCT 'left' AS list, id::VARCHAR AS raw_id, reported_dates_of_birth FROM left_parties WHERE type = 'Individual'
    UNION ALL
    SELECT DISTINCT 'right', id::VARCHAR, reported_dates_of_birth FROM right_parties WHERE type = 'Individual'
),
s AS (
    SELECT list, lower(trim(d, ' ')) AS dob
    FROM (SELECT list, unnest(CASE WHEN len(coalesce(reported_dates_of_birth, [])) = 0 THEN [NULL] ELSE reported_dates_of_birth END) AS d FROM p)
)
SELECT list, CAST(length(dob) AS INTEGER) AS length, count(*) AS strings, min(dob) AS min_dob, max(dob) AS max_dob
FROM s GROUP BY list, length(dob)
