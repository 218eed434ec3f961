SELECT level, year, stage,
       (SELECT min(host) FROM stg_editions e WHERE e.year = t.year) AS host_nation,
       matches, goals, draws, goals / nullif(matches, 0) AS goals_per_match
FROM (
    SELECT CASE grouping(year, stage) WHEN 0 THEN 'stage' WHEN 1 THEN 'edition' ELSE 'all' END
               AS level,
           year, stage, count(*) AS matches, coalesce(sum(score1 + score2), 0)::bigint AS goals,
           count(*) FILTER (score1 = score2) AS draws
    FROM stg_matches WHERE score1 IS NOT NULL AND score2 IS NOT NULL GROUP BY ROLLUP (year, stage)
) t
