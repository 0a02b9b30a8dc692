-- Best left organisation for each right organisation, by brute force over all name pairs.
-- Edit distances count characters: ASCII pairs use levenshtein, others a dynamic-programming
-- table over the characters (DuckDB's levenshtein counts bytes).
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
