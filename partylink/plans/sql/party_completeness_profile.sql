-- Null and empty field counts per list and raw type after removing repeated records.
WITH p AS (
    SELECT 'left' AS list, * EXCLUDE (id), id::VARCHAR AS raw_id FROM left_parties
    UNION ALL
    SELECT 'right', * EXCLUDE (id), id::VARCHAR FROM right_parties
),
d AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY list, raw_id) = 1)
SELECT list, type, count(*) AS records,
       count(*) FILTER (WHERE name IS NULL) AS null_name,
       count(*) FILTER (WHERE trim(name, ' ') = '') AS empty_name,
       count(*) FILTER (WHERE aliases IS NULL) AS null_aliases,
       count(*) FILTER (WHERE len(aliases) = 0) AS empty_aliases,
       count(*) FILTER (WHERE addresses IS NULL) AS null_addresses,
       count(*) FILTER (WHERE reported_dates_of_birth IS NULL) AS null_dates,
       count(*) FILTER (WHERE len(reported_dates_of_birth) = 0) AS empty_dates,
       count(*) FILTER (WHERE nationality IS NULL) AS null_nationality,
       count(*) FILTER (WHERE len(nationality) = 0) AS empty_nationality
FROM d GROUP BY list, type
