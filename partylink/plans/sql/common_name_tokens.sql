-- The 100 most common name words per list by parties using them.
WITH p AS (
    SELECT 'left' AS list, id AS raw_id, aliases, name FROM left_parties
    UNION ALL SELECT 'right', id::VARCHAR, aliases, name FROM right_parties
),
nm AS (SELECT list, raw_id, lower(trim(n.value, ' ')) AS v
       FROM (SELECT list, raw_id, unnest(CASE WHEN aliases IS NULL THEN NULL ELSE list_concat(aliases, [{'type': 'name', 'value': name}]) END) AS n FROM p)
       WHERE n.value IS NOT NULL),
w AS (SELECT list, raw_id, unnest(string_split(v, ' ')) AS word FROM nm),
c AS (SELECT list, word, count(DISTINCT raw_id) AS parties FROM w WHERE word <> '' GROUP BY list, word),
r AS (SELECT *, row_number() OVER (PARTITION BY list ORDER BY parties DESC, word ASC) AS rk FROM c)
SELECT list, word, parties, CAST(rk AS INTEGER) AS rank FROM r WHERE rk <= 100
