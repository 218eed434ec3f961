WITH
loaded_matches AS (
    SELECT 1 AS load_no, * FROM stg_matches
    UNION ALL BY NAME SELECT 2 AS load_no, * FROM late_matches
),
loaded_teams AS (
    SELECT 1 AS load_no, * FROM stg_teams UNION ALL BY NAME SELECT 2 AS load_no, * FROM late_teams
),
first_countries AS (
    SELECT coalesce(canonical_name, team) AS country_name, min(load_no) AS load_no
    FROM (
        SELECT load_no, unnest([team1, team2]) AS team FROM loaded_matches
        UNION ALL SELECT 1, team FROM stg_field UNION ALL SELECT 1, team FROM stg_train
    ) LEFT JOIN country_name_map ON raw_name = team
    WHERE team IS NOT NULL GROUP BY ALL
),
loaded_players AS (
    SELECT p.* REPLACE (if(isnan(assists), NULL, round_even(assists, 0)) AS assists), country_name
    FROM (
        SELECT 1 AS load_no, * FROM stg_players
        UNION ALL BY NAME SELECT 2 AS load_no, * FROM late_players
    ) p
    LEFT JOIN country_name_map ON raw_name = team_country
    LEFT JOIN first_countries c
        ON country_name = coalesce(canonical_name, team_country) AND c.load_no <= p.load_no
),
first_players AS (
    SELECT player, country_name, position, club, min(load_no) AS load_no
    FROM loaded_players WHERE player IS NOT NULL GROUP BY ALL
),
added AS (
    SELECT 'dim_country' AS table_name, load_no FROM first_countries
    UNION ALL SELECT 'dim_player', load_no FROM first_players
    UNION ALL
    SELECT 'dim_tournament_edition', min(load_no)
    FROM (
        SELECT 1 AS load_no, year FROM edition_years
        UNION ALL SELECT 2, try_cast(year AS int) FROM late_editions
    )
    WHERE year IS NOT NULL GROUP BY year
    UNION ALL
    SELECT 'fact_matches', load_no FROM loaded_matches
    WHERE (date IS NULL OR regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date >= '0001'
                           AND try_cast(date AS date) IS NOT NULL)
      AND least(score1, score2, 0) >= -2147483648 AND greatest(score1, score2, 0) <= 2147483647
    UNION ALL
    SELECT 'fact_player_stats', p.load_no
    FROM loaded_players p LEFT JOIN first_players d
        ON d.player = p.player AND d.country_name = p.country_name AND d.load_no <= p.load_no
    WHERE least(goals, assists, pens_made, games, 0) >= -2147483648
      AND greatest(goals, assists, pens_made, games, 0) <= 2147483647
    UNION ALL
    SELECT 'fact_team_stats', load_no FROM loaded_teams
    WHERE coalesce(isnan(possession) OR abs(possession) < 999.995, true)
      AND coalesce(isnan(avg_age) OR abs(avg_age) < 999.95, true)
      AND least(goals, goals_against, shots, cards_yellow, cards_red, 0) >= -2147483648
      AND greatest(goals, goals_against, shots, cards_yellow, cards_red, 0) <= 2147483647
),
reported AS (
    SELECT load_no, unnest(['dim_country', 'dim_tournament_edition', 'dim_player', 'fact_matches',
                            'fact_player_stats', 'fact_team_stats']) AS table_name
    FROM (VALUES (1), (2)) loads(load_no)
)
SELECT load_no, table_name, count(added.load_no) AS rows_added
FROM reported LEFT JOIN added USING (load_no, table_name) GROUP BY ALL
