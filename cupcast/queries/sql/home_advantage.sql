SELECT confederation,
       CASE coalesce(m.canonical_name, country) WHEN country_name THEN 'home'
            WHEN opponent THEN 'away' ELSE if(country IS NULL, 'unknown', 'neutral') END AS ground,
       count(*) AS appearances, count(*) FILTER (scored > conceded) AS wins,
       count(*) FILTER (scored = conceded) AS draws, sum(scored)::bigint AS goals_for,
       sum(conceded)::bigint AS goals_against, avg((scored > conceded)::int) AS win_rate
FROM sides JOIN countries USING (country_name)
LEFT JOIN country_name_map m ON m.raw_name = country
GROUP BY ALL
