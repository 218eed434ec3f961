SELECT player AS player_name, country_name, count(*) AS source_rows,
       count(DISTINCT (position, club)) AS dimension_rows,
       source_rows * dimension_rows AS joined_rows
FROM named_players SEMI JOIN countries USING (country_name)
WHERE player IS NOT NULL GROUP BY player, country_name HAVING dimension_rows > 1
