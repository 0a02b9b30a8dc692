-- Final matches per job.
WITH om AS (
WITH
lrec AS (
    SELECT row_number() OVER () AS rec,
           CASE WHEN regexp_full_match(trim(id, ' '), '[0-9]+') THEN TRY_CAST(trim(id, ' ') AS BIGINT) END AS pid,
           name, aliases, addresses
    FROM left_parties WHERE type = 'Entity'
),
rrec AS (
    SELECT row_number() OVER () AS rec, id AS pid, name, aliases, addresses
    FROM right_parties WHERE type = 'Entity'
),
lnames AS (
    SELECT DISTINCT rec, pid, lower(trim(n.value, ' ')) AS nm
    FROM (SELECT rec, pid, unnest(CASE WHEN aliases IS NULL THEN NULL
                                       ELSE list_concat(aliases, [{'type': 'name', 'value': name}]) END) AS n FROM lrec)
    WHERE n.value IS NOT NULL
),
rnames AS (
    SELECT DISTINCT rec, pid, lower(trim(n.value, ' ')) AS nm
    FROM (SELECT rec, pid, unnest(CASE WHEN aliases IS NULL THEN NULL
                                       ELSE list_concat(aliases, [{'type': 'name', 'value': name}]) END) AS n FROM rrec)
    WHERE n.value IS NOT NULL
),
laddr AS (
    SELECT rec, lower(trim(a.country, ' ')) AS c, lower(trim(a.value, ' ')) AS v, lower(trim(a.postal_code, ' ')) AS p
    FROM (SELECT rec, unnest(CASE WHEN len(coalesce(addresses, [])) = 0 THEN [NULL] ELSE addresses END) AS a FROM lrec)
),
raddr AS (
    SELECT rec, lower(trim(a.country, ' ')) AS c, lower(trim(a.value, ' ')) AS v, lower(trim(a.postal_code, ' ')) AS p
    FROM (SELECT rec, unnest(CASE WHEN len(coalesce(addresses, [])) = 0 THEN [NULL] ELSE addresses END) AS a FROM rrec)
),
ln AS (SELECT DISTINCT nm AS a FROM lnames),
rn AS (SELECT DISTINCT nm AS b FROM rnames),
pre AS (
    SELECT a, b,
           levenshtein(regexp_replace(a, '[^\x00-\x7F]', '?', 'g'), regexp_replace(b, '[^\x00-\x7F]', '?', 'g')) AS f,
           (strlen(a) = length(a) AND strlen(b) = length(b)) AS is_ascii
    FROM ln, rn WHERE abs(length(a) - length(b)) <= 2
),
wide AS (
    SELECT a, b, list_reduce(string_split(a, ''), lambda prev, ca: list_reduce(range(1, length(b) + 1), lambda acc, j: list_append(acc, least(prev[j + 1] + 1, acc[j] + 1, prev[j] + (ca != string_split(b, '')[j])::INT)), [prev[1] + 1]), range(0, length(b) + 1))[length(b) + 1] AS d
    FROM pre WHERE f <= 2 AND NOT is_ascii
),
np AS (
    SELECT a, b, f AS d FROM pre WHERE f <= 2 AND is_ascii
    UNION ALL SELECT a, b, d FROM wide WHERE d <= 2
),
cand AS (
    SELECT rnm.pid AS ofac_id, lnm.pid AS uk_id, np.b AS ofac_name, np.a AS uk_name,
           ra.c AS ofac_c, la.c AS uk_c, ra.v AS ofac_v, la.v AS uk_v, ra.p AS ofac_p, la.p AS uk_p, np.d AS nd
    FROM np
    JOIN lnames lnm ON lnm.nm = np.a JOIN laddr la ON la.rec = lnm.rec
    JOIN rnames rnm ON rnm.nm = np.b JOIN raddr ra ON ra.rec = rnm.rec
),
dist AS (
    SELECT *,
        CASE WHEN uk_c IS NULL OR ofac_c IS NULL THEN 1
             WHEN strlen(uk_c) = length(uk_c) AND strlen(ofac_c) = length(ofac_c) THEN levenshtein(uk_c, ofac_c)
             ELSE list_reduce(string_split(uk_c, ''), lambda prev, ca: list_reduce(range(1, length(ofac_c) + 1), lambda acc, j: list_append(acc, least(prev[j + 1] + 1, acc[j] + 1, prev[j] + (ca != string_split(ofac_c, '')[j])::INT)), [prev[1] + 1]), range(0, length(ofac_c) + 1))[length(ofac_c) + 1] END AS cd,
        CASE WHEN uk_v IS NULL OR ofac_v IS NULL THEN 1
             WHEN strlen(uk_v) = length(uk_v) AND strlen(ofac_v) = length(ofac_v) THEN levenshtein(uk_v, ofac_v)
             ELSE list_reduce(string_split(uk_v, ''), lambda prev, ca: list_reduce(range(1, length(ofac_v) + 1), lambda acc, j: list_append(acc, least(prev[j + 1] + 1, acc[j] + 1, prev[j] + (ca != string_split(ofac_v, '')[j])::INT)), [prev[1] + 1]), range(0, length(ofac_v) + 1))[length(ofac_v) + 1] END AS vd,
        CASE WHEN uk_p IS NULL OR ofac_p IS NULL THEN 1
             WHEN strlen(uk_p) = length(uk_p) AND strlen(ofac_p) = length(ofac_p) THEN levenshtein(uk_p, ofac_p)
             ELSE list_reduce(string_split(uk_p, ''), lambda prev, ca: list_reduce(range(1, length(ofac_p) + 1), lambda acc, j: list_append(acc, least(prev[j + 1] + 1, acc[j] + 1, prev[j] + (ca != string_split(ofac_p, '')[j])::INT)), [prev[1] + 1]), range(0, length(ofac_p) + 1))[length(ofac_p) + 1] END AS pd
    FROM cand
),
gated AS (SELECT * FROM dist WHERE cd <= 2),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY ofac_id
        ORDER BY nd, cd, vd, pd, uk_id NULLS FIRST, uk_name NULLS FIRST, ofac_name NULLS FIRST,
                 uk_c NULLS FIRST, ofac_c NULLS FIRST, uk_v NULLS FIRST, ofac_v NULLS FIRST,
                 uk_p NULLS FIRST, ofac_p NULLS FIRST) AS rn
    FROM gated
)
SELECT uk_id, ofac_id, uk_name, ofac_name,
       uk_c AS uk_address_country, ofac_c AS ofac_address_country,
       uk_v AS uk_address_value, ofac_v AS ofac_address_value,
       uk_p AS uk_address_postal_code, ofac_p AS ofac_address_postal_code,
       CAST(nd AS INTEGER) AS name_distance, CAST(cd AS INTEGER) AS address_country_distance,
       CAST(vd AS INTEGER) AS address_value_distance, CAST(pd AS INTEGER) AS address_postal_code_distance,
       CAST(1 AS INTEGER) AS rank
FROM ranked WHERE rn = 1
),
pm AS (
WITH
lrec AS (
    SELECT row_number() OVER () AS rec,
           CASE WHEN regexp_full_match(trim(id, ' '), '[0-9]+') THEN TRY_CAST(trim(id, ' ') AS BIGINT) END AS pid,
           name, aliases, nationality, place_of_birth, reported_dates_of_birth
    FROM left_parties WHERE type = 'Individual'
),
rrec AS (
    SELECT row_number() OVER () AS rec, id AS pid, name, aliases, nationality, place_of_birth, reported_dates_of_birth
    FROM right_parties WHERE type = 'Individual'
),
lnames AS (
    SELECT DISTINCT rec, pid, lower(trim(n.value, ' ')) AS nm
    FROM (SELECT rec, pid, unnest(CASE WHEN aliases IS NULL THEN NULL
                                       ELSE list_concat(aliases, [{'type': 'name', 'value': name}]) END) AS n FROM lrec)
    WHERE n.value IS NOT NULL
),
rnames AS (
    SELECT DISTINCT rec, pid, lower(trim(n.value, ' ')) AS nm
    FROM (SELECT rec, pid, unnest(CASE WHEN aliases IS NULL THEN NULL
                                       ELSE list_concat(aliases, [{'type': 'name', 'value': name}]) END) AS n FROM rrec)
    WHERE n.value IS NOT NULL
),
lattr AS (
    SELECT rec, lower(trim(place_of_birth, ' ')) AS pob, lower(trim(nat, ' ')) AS nat
    FROM (SELECT rec, place_of_birth, unnest(CASE WHEN len(coalesce(nationality, [])) = 0 THEN [NULL] ELSE nationality END) AS nat FROM lrec)
),
rattr AS (
    SELECT rec, lower(trim(place_of_birth, ' ')) AS pob, lower(trim(nat, ' ')) AS nat
    FROM (SELECT rec, place_of_birth, unnest(CASE WHEN len(coalesce(nationality, [])) = 0 THEN [NULL] ELSE nationality END) AS nat FROM rrec)
),
ln AS (SELECT DISTINCT nm AS a FROM lnames),
rn AS (SELECT DISTINCT nm AS b FROM rnames),
pre AS (
    SELECT a, b,
           levenshtein(regexp_replace(a, '[^\x00-\x7F]', '?', 'g'), regexp_replace(b, '[^\x00-\x7F]', '?', 'g')) AS f,
           (strlen(a) = length(a) AND strlen(b) = length(b)) AS is_ascii
    FROM ln, rn WHERE abs(length(a) - length(b)) <= 2
),
wide AS (
    SELECT a, b, list_reduce(string_split(a, ''), lambda prev, ca: list_reduce(range(1, length(b) + 1), lambda acc, j: list_append(acc, least(prev[j + 1] + 1, acc[j] + 1, prev[j] + (ca != string_split(b, '')[j])::INT)), [prev[1] + 1]), range(0, length(b) + 1))[length(b) + 1] AS d
    FROM pre WHERE f <= 2 AND NOT is_ascii
),
np AS (
    SELECT a, b, f AS d FROM pre WHERE f <= 2 AND is_ascii
    UNION ALL SELECT a, b, d FROM wide WHERE d <= 2
),
cand AS (
    SELECT DISTINCT rnm.pid AS ofac_id, lnm.pid AS uk_id, np.b AS ofac_name, np.a AS uk_name,
           ra.pob AS ofac_pob, la.pob AS uk_pob, ra.nat AS ofac_nat, la.nat AS uk_nat, np.d AS nd
    FROM np
    JOIN lnames lnm ON lnm.nm = np.a JOIN lattr la ON la.rec = lnm.rec
    JOIN rnames rnm ON rnm.nm = np.b JOIN rattr ra ON ra.rec = rnm.rec
),
ldob AS (
    SELECT pid AS id, dob,
           CASE WHEN regexp_full_match(dob, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(dob, '%d/%m/%Y') AS DATE) END AS dday,
           CASE WHEN regexp_full_match(regexp_extract(dob, '^[^/]*/(.*)$', 1), '[0-9]{2}/[0-9]{4}')
                THEN CAST(try_strptime('01/' || regexp_extract(dob, '^[^/]*/(.*)$', 1), '%d/%m/%Y') AS DATE) END AS dmonth,
           CASE WHEN regexp_full_match(regexp_extract(dob, '^[^/]*/[^/]*/(.*)$', 1), '[0-9]{4}')
                THEN make_date(CAST(regexp_extract(dob, '^[^/]*/[^/]*/(.*)$', 1) AS INTEGER), 1, 1) END AS dyear
    FROM (SELECT pid, lower(trim(d, ' ')) AS dob FROM (SELECT pid, unnest(reported_dates_of_birth) AS d FROM lrec))
),
lint AS (
    SELECT id, dob,
           CASE WHEN dday IS NOT NULL THEN dday WHEN dmonth IS NOT NULL THEN dmonth WHEN dyear IS NOT NULL THEN dyear END AS min_dob,
           CASE WHEN dday IS NOT NULL THEN dday WHEN dmonth IS NOT NULL THEN last_day(dmonth)
                WHEN dyear IS NOT NULL THEN CAST(dyear + INTERVAL 1 YEAR - INTERVAL 1 DAY AS DATE) END AS max_dob
    FROM ldob
),
rparts AS (
    SELECT pid AS id, dob, starts_with(dob, 'circa') AS circa,
           CASE WHEN contains(dob, ' to ') THEN string_split(dob, ' to ')[1] ELSE replace(dob, 'circa ', '') END AS p1,
           CASE WHEN contains(dob, ' to ') THEN string_split(dob, ' to ')[2] END AS p2
    FROM (SELECT pid, lower(trim(d, ' ')) AS dob FROM (SELECT pid, unnest(reported_dates_of_birth) AS d FROM rrec))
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
),
rint AS (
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
),
scored AS (
    SELECT c.*, l.dob AS uk_dob, r.dob AS ofac_dob, l.min_dob AS uk_min,
           abs(datediff('day', l.min_dob, r.min_dob)) AS dd,
           CASE WHEN uk_pob IS NULL OR ofac_pob IS NULL THEN -1
                ELSE len(list_intersect(list_transform(string_split(uk_pob, ','), lambda x: trim(x, ' ')),
                                        list_transform(string_split(ofac_pob, ','), lambda x: trim(x, ' ')))) END AS po,
           CASE WHEN uk_nat IS NULL OR ofac_nat IS NULL THEN -1
                ELSE len(list_intersect(list_transform(string_split(uk_nat, ','), lambda x: trim(x, ' ')),
                                        list_transform(string_split(ofac_nat, ','), lambda x: trim(x, ' ')))) END AS nao
    FROM cand c
    JOIN lint l ON l.id = c.uk_id
    JOIN rint r ON r.id = c.ofac_id
    WHERE l.min_dob BETWEEN r.min_dob AND r.max_dob OR l.max_dob BETWEEN r.min_dob AND r.max_dob
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY ofac_id
        ORDER BY nd, dd, po DESC, nao DESC, uk_min, uk_id NULLS FIRST, uk_name NULLS FIRST, ofac_name NULLS FIRST,
                 uk_dob NULLS FIRST, ofac_dob NULLS FIRST, uk_pob NULLS FIRST, ofac_pob NULLS FIRST,
                 uk_nat NULLS FIRST, ofac_nat NULLS FIRST) AS rn
    FROM scored
)
SELECT uk_id, ofac_id, uk_name, ofac_name, uk_dob, ofac_dob,
       uk_pob AS uk_place_of_birth, ofac_pob AS ofac_place_of_birth,
       uk_nat AS uk_nationality, ofac_nat AS ofac_nationality,
       CAST(nd AS INTEGER) AS name_distance, CAST(dd AS INTEGER) AS dob_distance,
       CAST(po AS INTEGER) AS place_of_birth_overlap, CAST(nao AS INTEGER) AS nationality_overlap,
       CAST(1 AS INTEGER) AS rank
FROM ranked WHERE rn = 1
)
SELECT 'organizations' AS job, (SELECT count(*) FROM om) AS matches
UNION ALL SELECT 'persons', (SELECT count(*) FROM pm)
