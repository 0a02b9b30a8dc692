-- Per party: notices by kind and first and last publication.
WITH u AS (SELECT DISTINCT update_id, party_id, lower(trim(change, ' ')) AS change, published_at FROM list_updates)
SELECT party_id, count(DISTINCT update_id) AS notices,
       count(*) FILTER (WHERE change = 'add') AS adds, count(*) FILTER (WHERE change = 'amend') AS amends,
       count(*) FILTER (WHERE change = 'remove') AS removes,
       min(published_at) AS first_published, max(published_at) AS last_published
FROM u GROUP BY party_id
