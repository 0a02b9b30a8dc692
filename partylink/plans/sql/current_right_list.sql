-- The right list after applying the change feed in publication order: the last notice per id decides.
WITH u AS (SELECT DISTINCT update_id, party_id, lower(trim(change, ' ')) AS change, published_at, record.type AS type, record.name AS name FROM list_updates),
last AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY party_id ORDER BY published_at DESC, update_id DESC) = 1),
snap AS (SELECT DISTINCT id, type, name FROM right_parties)
SELECT id, type, name, CAST(NULL AS TIMESTAMPTZ) AS updated_at FROM snap WHERE id NOT IN (SELECT party_id FROM last)
UNION ALL
SELECT party_id AS id, type, name, published_at AS updated_at FROM last WHERE change <> 'remove'
