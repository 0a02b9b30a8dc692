-- Notices received more than seven days after publication.
SELECT DISTINCT update_id, party_id, lower(trim(change, ' ')) AS change,
       CAST(floor((epoch_us(received_at) - epoch_us(published_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM list_updates
WHERE epoch_us(received_at) - epoch_us(published_at) > CAST(7 * 86400 AS BIGINT) * 1000000
