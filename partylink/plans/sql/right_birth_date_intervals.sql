-- Right text birth dates as intervals, with circa padding and spans.
WITH rparts AS (
    SELECT id, dob, starts_with(dob, 'circa') AS circa,
           CASE WHEN contains(dob, ' to ') THEN string_split(dob, ' to ')[1] ELSE replace(dob, 'circa ', '') END AS p1,
           CASE WHEN contains(dob, ' to ') THEN string_split(dob, ' to ')[2] END AS p2
    FROM (SELECT id, lower(trim(d, ' ')) AS dob
          FROM (SELECT id, unnest(reported_dates_of_birth) AS d FROM right_parties WHERE type = 'Individual'))
),
rparsed AS (
    SELECT id, dob, circa,
        CASE WHEN regexp_full_match(p1, '[0-9]{2} [a-z]{3} [0-9]{4}') THEN CAST(try_strptime(p1, '%d %b %Y') AS DATE) END AS d1,
        CASE WHEN regexp_full_match(p1, '[a-z]{3} [0-9]{4}') THEN CAST(try_strptime('01 ' || p1, '%d %b %Y') AS DATE) END AS m1,
        CASE WHEN regexp_extract(p1, '([0-9]{4})$', 1) <> '' THEN make_date(CAST(regexp_extract(p1, '([0-9]{4})$', 1) AS INTEGER), 1, 1) END AS y1,
        CASE WHEN regexp_full_match(p2, '[0-9]{2} [a-z]{3} [0-9]{4}') THEN CAST(try_strptime(p2, '%d %b %Y') AS DATE) END AS d2,
        CASE WHEN regexp_full_match(p2, '[a-z]{3} [0-9]{4}') THEN CAST(try_strptime('01 ' || p2, '%d %b %Y') AS DATE) END AS m2,
        CASE WHEN regexp_extract(p2, '([0-9]{4})$', 1) <> '' THEN make_date(CAST(regexp_extract(p2, '([0-9]{4})$', 1) AS INTEGER), 1, 1) END AS y2
    FROM rparts
)
SELECT id, dob, circa,
    CASE WHEN d1 IS NOT NULL THEN CAST(d1 - INTERVAL (CASE WHEN circa THEN 15 ELSE 0 END) DAY AS DATE)
         WHEN m1 IS NOT NULL THEN CAST(m1 - INTERVAL (CASE WHEN circa THEN 2 ELSE 0 END) MONTH AS DATE)
         WHEN y1 IS NOT NULL THEN CAST(y1 - INTERVAL (CASE WHEN circa THEN 6 ELSE 0 END) MONTH AS DATE) END AS min_dob,
    coalesce(
      CASE WHEN d2 IS NOT NULL THEN CAST(d2 + INTERVAL (CASE WHEN circa THEN 15 ELSE 0 END) DAY AS DATE)
           WHEN m2 IS NOT NULL THEN CAST(last_day(m2) + INTERVAL (CASE WHEN circa THEN 2 ELSE 0 END) MONTH AS DATE)
           WHEN y2 IS NOT NULL THEN CAST(CAST(y2 + INTERVAL 1 YEAR - INTERVAL 1 DAY AS DATE) + INTERVAL (CASE WHEN circa THEN 6 ELSE 0 END) MONTH AS DATE) END,
      CASE WHEN d1 IS NOT NULL THEN CAST(d1 + INTERVAL (CASE WHEN circa THEN 15 ELSE 0 END) DAY AS DATE)
           WHEN m1 IS NOT NULL THEN CAST(last_day(m1) + INTERVAL (CASE WHEN circa THEN 2 ELSE 0 END) MONTH AS DATE)
           WHEN y1 IS NOT NULL THEN CAST(CAST(y1 + INTERVAL 1 YEAR - INTERVAL 1 DAY AS DATE) + INTERVAL (CASE WHEN circa THEN 6 ELSE 0 END) MONTH AS DATE) END
    ) AS max_dob
FROM rparsed
