SELECT if(grouping(confederation) = 1, 'all', 'confederation') AS scope, confederation,
       count(DISTINCT country_name) AS countries, avg(possession_pct) AS possession_pct
FROM team_facts JOIN countries USING (country_name)
GROUP BY ROLLUP (confederation)
