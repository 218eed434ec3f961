WITH squads AS (
    SELECT country_name, count(*) AS size, sum(goals) AS goals
    FROM (
        SELECT country_name, player, max(goals) AS goals
        FROM named_players WHERE player IS NOT NULL GROUP BY ALL
    )
    GROUP BY ALL
),
teams AS (SELECT country_name, max(goals) AS team_goals FROM named_teams GROUP BY ALL)
SELECT country_name, coalesce(size, 0) AS players, coalesce(goals, 0)::bigint AS player_goals,
       team_goals,
       CASE WHEN team_goals IS NULL THEN 'no_team_total' WHEN players = 0 THEN 'no_players'
            WHEN player_goals = team_goals THEN 'equal' ELSE 'different' END AS status
FROM (SELECT country_name FROM named_players UNION SELECT country_name FROM named_teams)
LEFT JOIN squads USING (country_name) LEFT JOIN teams USING (country_name)
WHERE country_name IS NOT NULL
