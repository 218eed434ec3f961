WITH appended AS (
    SELECT 'current' AS origin, player AS player_name, club, goals, 0 AS assists,
           pens_made AS penalties, 0 AS matches_played
    FROM stg_players
    UNION ALL SELECT 'history', player, NULL, goals, assists, 0, matches_played FROM stg_top_scorers
)
SELECT origin, player_name, club, COLUMNS(['goals', 'assists', 'penalties', 'matches_played'])::int,
       DATE '2026-06-30' AS stat_date
FROM appended
WHERE least(goals, assists, penalties, matches_played) >= -2147483648
  AND greatest(goals, assists, penalties, matches_played) <= 2147483647
