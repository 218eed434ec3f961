SELECT match_date, count(*) AS matches, sum(score1 + score2)::bigint AS goals,
       count(*) FILTER (score1 = score2) AS draws, max(abs(score1 - score2)) AS widest_margin
FROM (SELECT DISTINCT * FROM named_matches)
WHERE match_date IS NOT NULL AND score1 IS NOT NULL AND score2 IS NOT NULL GROUP BY ALL
