-- One row per notice, change kind normalised.
SELECT DISTINCT update_id, party_id, lower(trim(change, ' ')) AS change, published_at, received_at FROM list_updates
