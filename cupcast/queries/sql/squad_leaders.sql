SELECT country_name,
       row_number() OVER (
           PARTITION BY country_name ORDER BY goals + assists DESC, goals DESC, player_name
       )::int AS place,
       player_name, goals, assists, matches_played,
       goals / nullif(sum(goals) OVER (PARTITION BY country_name), 0) AS goal_share
FROM player_totals QUALIFY place <= 3
