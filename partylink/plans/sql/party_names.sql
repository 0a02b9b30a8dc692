-- Every record's normalised names: aliases plus the primary name; a null aliases array loses them all.
WITH p AS (
    SELECT 'left' AS list, CASE WHEN regexp_full_match(trim(id, ' '), '[0-9]+') THEN TRY_CAST(trim(id, ' ') AS BIGINT) END AS id, name, aliases FROM left_parties
    UNION ALL
    SELECT 'right', id, name, aliases FROM right_parties
)
SELECT DISTINCT list, id, lower(trim(n.type, ' ')) AS alias_type, lower(trim(n.value, ' ')) AS alias_value
FROM (SELECT list, id, unnest(CASE WHEN aliases IS NULL THEN [NULL]
                                   ELSE list_concat(aliases, [{'type': 'name', 'value': name}]) END) AS n FROM p)
