-- Source records of reviewed parties, after removing repeated rows.
SELECT 'left' AS list, CASE WHEN regexp_full_match(trim(id, ' '), '[0-9]+') THEN TRY_CAST(trim(id, ' ') AS BIGINT) END AS id, type, name
FROM (SELECT DISTINCT ON (id) * FROM left_parties)
WHERE CASE WHEN regexp_full_match(trim(id, ' '), '[0-9]+') THEN TRY_CAST(trim(id, ' ') AS BIGINT) END IN (SELECT left_id FROM match_reviews)
UNION ALL
SELECT 'right', id, type, name FROM (SELECT DISTINCT ON (id) * FROM right_parties)
WHERE id IN (SELECT right_id FROM match_reviews)
