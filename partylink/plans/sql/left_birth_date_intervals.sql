-- Left numeric birth dates as intervals: a real day, else a real month after the first slash,
-- else a four-digit year after the second slash.
WITH ldob AS (
    SELECT id, dob,
           CASE WHEN regexp_full_match(dob, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(dob, '%d/%m/%Y') AS DATE) END AS dday,
           CASE WHEN regexp_full_match(regexp_extract(dob, '^[^/]*/(.*)$', 1), '[0-9]{2}/[0-9]{4}')
                THEN CAST(try_strptime('01/' || regexp_extract(dob, '^[^/]*/(.*)$', 1), '%d/%m/%Y') AS DATE) END AS dmonth,
           CASE WHEN regexp_full_match(regexp_extract(dob, '^[^/]*/[^/]*/(.*)$', 1), '[0-9]{4}')
                THEN make_date(CAST(regexp_extract(dob, '^[^/]*/[^/]*/(.*)$', 1) AS INTEGER), 1, 1) END AS dyear
    FROM (SELECT CASE WHEN regexp_full_match(trim(id, ' '), '[0-9]+') THEN TRY_CAST(trim(id, ' ') AS BIGINT) END AS id,
                 lower(trim(d, ' ')) AS dob
          FROM (SELECT id, unnest(reported_dates_of_birth) AS d FROM left_parties WHERE type = 'Individual'))
)
SELECT id, dob,
       CASE WHEN dday IS NOT NULL THEN dday WHEN dmonth IS NOT NULL THEN dmonth WHEN dyear IS NOT NULL THEN dyear END AS min_dob,
       CASE WHEN dday IS NOT NULL THEN dday WHEN dmonth IS NOT NULL THEN last_day(dmonth)
            WHEN dyear IS NOT NULL THEN CAST(dyear + INTERVAL 1 YEAR - INTERVAL 1 DAY AS DATE) END AS max_dob
FROM ldob
