SELECT d.country_name, d.match_date, count(*) FILTER (scored > conceded) AS wins,
       count(*) FILTER (scored = conceded) AS draws, count(*) FILTER (scored < conceded) AS losses,
       coalesce(sum(scored), 0)::bigint AS goals_scored,
       coalesce(sum(conceded), 0)::bigint AS goals_received
FROM (SELECT DISTINCT country_name, match_date FROM sides WHERE match_date IS NOT NULL) d
LEFT JOIN sides s ON s.country_name = d.country_name
    AND s.match_date BETWEEN d.match_date - 1461 AND d.match_date - 1
GROUP BY ALL
