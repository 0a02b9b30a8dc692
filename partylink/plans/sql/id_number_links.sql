-- Left/right id pairs sharing a normalised, non-empty identity number.
WITH l AS (
    SELECT DISTINCT CASE WHEN regexp_full_match(trim(id, ' '), '[0-9]+') THEN TRY_CAST(trim(id, ' ') AS BIGINT) END AS uk_id,
           lower(trim(n.value, ' ')) AS v
    FROM (SELECT id, unnest(id_numbers) AS n FROM left_parties)
),
r AS (SELECT DISTINCT id AS ofac_id, lower(trim(n.value, ' ')) AS v FROM (SELECT id, unnest(id_numbers) AS n FROM right_parties))
SELECT uk_id, ofac_id, l.v AS id_number_value FROM l JOIN r ON l.v = r.v
WHERE uk_id IS NOT NULL AND l.v <> ''
