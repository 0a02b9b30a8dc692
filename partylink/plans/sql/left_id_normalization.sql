-- Raw left ids and their 64-bit numbers.
SELECT raw_id, n AS id, n IS NOT NULL AS valid
FROM (SELECT DISTINCT id AS raw_id,
             CASE WHEN regexp_full_match(trim(id, ' '), '[0-9]+') THEN TRY_CAST(trim(id, ' ') AS BIGINT) END AS n
      FROM left_parties)
