-- Distinct raw ids per list and raw type.
SELECT 'left' AS list, type, count(DISTINCT id) AS parties FROM left_parties GROUP BY type
UNION ALL
SELECT 'right', type, count(DISTINCT id) FROM right_parties GROUP BY type
