-- Organisations flattened per record: every name x identity number x address, normalised.
WITH p AS (
    SELECT 'left' AS list, CASE WHEN regexp_full_match(trim(id, ' '), '[0-9]+') THEN TRY_CAST(trim(id, ' ') AS BIGINT) END AS id,
           row_number() OVER () AS rec, * EXCLUDE (id) FROM left_parties WHERE type = 'Entity'
    UNION ALL
    SELECT 'right', id, -row_number() OVER (), * EXCLUDE (id) FROM right_parties WHERE type = 'Entity'
),
nm AS (SELECT rec, unnest(CASE WHEN aliases IS NULL THEN [NULL] ELSE list_concat(aliases, [{'type': 'name', 'value': name}]) END) AS a FROM p),
num AS (SELECT rec, unnest(CASE WHEN len(coalesce(id_numbers, [])) = 0 THEN [NULL] ELSE id_numbers END) AS n FROM p),
ad AS (SELECT rec, unnest(CASE WHEN len(coalesce(addresses, [])) = 0 THEN [NULL] ELSE addresses END) AS d FROM p)
SELECT DISTINCT p.list, p.id, lower(trim(p.name, ' ')) AS name,
       lower(trim(nm.a.value, ' ')) AS alias_value, lower(trim(nm.a.type, ' ')) AS alias_type,
       lower(trim(num.n.value, ' ')) AS id_number_value, lower(trim(num.n.comment, ' ')) AS id_number_comment,
       lower(trim(p.position, ' ')) AS position,
       lower(trim(ad.d.country, ' ')) AS address_country, lower(trim(ad.d.value, ' ')) AS address_value,
       lower(trim(ad.d.postal_code, ' ')) AS address_postal_code
FROM p JOIN nm ON nm.rec = p.rec JOIN num ON num.rec = p.rec JOIN ad ON ad.rec = p.rec
