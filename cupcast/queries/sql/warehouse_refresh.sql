SELECT 'dim_country' AS table_name, count(*) AS row_count, 0::bigint AS null_key_rows FROM countries
UNION ALL SELECT 'dim_tournament_edition', count(*), 0 FROM edition_years
UNION ALL SELECT 'dim_player', count(*), count(*) - count(country_name) FROM player_members
UNION ALL
SELECT 'fact_matches', count(*),
       count(*) FILTER (year IS NULL OR home_country IS NULL OR away_country IS NULL)
FROM match_facts
UNION ALL SELECT 'fact_player_stats', count(*), count(*) - count(player_name) FROM player_facts
UNION ALL SELECT 'fact_team_stats', count(*), count(*) - count(country_name) FROM team_facts
UNION ALL SELECT 'predictions', 0, 0
