WITH tallies AS (
    SELECT max(goals) AS tally FROM named_players
    WHERE player IS NOT NULL AND country_name IS NOT NULL GROUP BY player, country_name
)
SELECT year, record_goals,
       (SELECT count(*) FROM tallies WHERE tally = record_goals) AS players_level,
       (SELECT count(*) FROM tallies WHERE tally > record_goals) AS players_above
FROM (SELECT year, max(goals) AS record_goals FROM stg_top_scorers GROUP BY ALL)
WHERE year IS NOT NULL AND record_goals IS NOT NULL
