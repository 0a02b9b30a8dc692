-- Pairs whose reviews carry two or more different normalised verdicts.
SELECT left_id, right_id, list_sort(list_distinct(list(lower(trim(verdict, ' '))))) AS verdicts,
       count(*) AS reviews, count(DISTINCT reviewer) AS reviewers
FROM match_reviews GROUP BY left_id, right_id
HAVING count(DISTINCT lower(trim(verdict, ' '))) >= 2
