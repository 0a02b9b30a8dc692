-- The latest verdict per reviewed pair, ties by the largest review id.
SELECT left_id, right_id, lower(trim(arg_max(verdict, (reviewed_at, review_id)), ' ')) AS verdict,
       max(reviewed_at) AS reviewed_at, count(*) AS reviews
FROM match_reviews GROUP BY left_id, right_id
