SELECT country_name, count(*) AS stat_rows,
       sum(COLUMNS(['goals_for', 'goals_against', 'shots', 'yellow_cards', 'red_cards']))::bigint,
       avg(possession_pct) AS possession_pct, avg(squad_age_avg) AS squad_age_avg
FROM team_facts WHERE country_name IS NOT NULL GROUP BY ALL
