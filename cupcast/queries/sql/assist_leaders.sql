SELECT player_name, country_name, assists, goals, matches_played,
       rank() OVER (ORDER BY assists DESC)::int AS assist_rank
FROM player_totals ORDER BY assists DESC, player_name, country_name LIMIT 10
