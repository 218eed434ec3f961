-- Definitions that the statements in this folder have in common. Each statement is run after them.
WITH
named_field AS (
    SELECT f.*, coalesce(m.canonical_name, f.team) AS country_name
    FROM stg_field f LEFT JOIN country_name_map m ON m.raw_name = f.team
),
named_train AS (
    SELECT t.*, coalesce(m.canonical_name, t.team) AS country_name
    FROM stg_train t LEFT JOIN country_name_map m ON m.raw_name = t.team
),
named_matches AS (
    SELECT s.*,
           coalesce(h.canonical_name, s.team1) AS home_country,
           coalesce(a.canonical_name, s.team2) AS away_country,
           CASE WHEN regexp_full_match(s.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND s.date >= '0001'
                THEN try_cast(s.date AS date) END AS match_date
    FROM stg_matches s
    LEFT JOIN country_name_map h ON h.raw_name = s.team1
    LEFT JOIN country_name_map a ON a.raw_name = s.team2
),
country_mentions AS (
    SELECT 1 AS batch, country_name, confederation, try_cast(world_rank AS int) AS world_rank
    FROM named_field
    UNION ALL SELECT 2, country_name, NULL, NULL FROM named_train
    UNION ALL SELECT 3, home_country, NULL, NULL FROM named_matches
    UNION ALL SELECT 4, away_country, NULL, NULL FROM named_matches
),
countries AS (
    SELECT * FROM country_mentions WHERE country_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY country_name ORDER BY batch, confederation NULLS LAST, world_rank NULLS LAST
    ) = 1
),
edition_years AS (
    SELECT year::int AS year FROM stg_editions WHERE try_cast(year AS int) IS NOT NULL
    UNION SELECT 2026
),
match_facts AS (
    SELECT e.year, home_country, away_country, score1::int AS home_score,
           score2::int AS away_score, stage, venue, match_date, notes
    FROM named_matches m LEFT JOIN edition_years e ON e.year = m.year
    WHERE (date IS NULL OR match_date IS NOT NULL)
      AND score1 IS NOT DISTINCT FROM try_cast(score1 AS int)
      AND score2 IS NOT DISTINCT FROM try_cast(score2 AS int)
),
results AS (
    SELECT * FROM named_matches
    WHERE score1 IS NOT NULL AND score2 IS NOT NULL AND home_country != away_country
),
sides AS (
    SELECT home_country AS country_name, away_country AS opponent, score1 AS scored,
           score2 AS conceded, year, match_date, country
    FROM results
    UNION ALL SELECT away_country, home_country, score2, score1, year, match_date, country
    FROM results
),
named_players AS (
    SELECT p.* REPLACE (if(isnan(p.assists), NULL, p.assists) AS assists),
           coalesce(m.canonical_name, p.team_country) AS country_name
    FROM stg_players p LEFT JOIN country_name_map m ON m.raw_name = p.team_country
),
player_members AS (
    SELECT DISTINCT player AS player_name, c.country_name, position, club
    FROM named_players p LEFT JOIN countries c ON c.country_name = p.country_name
    WHERE player IS NOT NULL
),
player_lines AS (
    SELECT player AS player_name, c.country_name, goals::int AS goals,
           round_even(assists, 0)::int AS assists, pens_made::int AS penalties,
           games::int AS matches_played
    FROM named_players p LEFT JOIN countries c ON c.country_name = p.country_name
    WHERE least(goals, round_even(assists, 0), pens_made, games, 0) >= -2147483648
      AND greatest(goals, round_even(assists, 0), pens_made, games, 0) <= 2147483647
),
player_facts AS (
    SELECT d.*, 2026 AS year, l.goals, l.assists, l.penalties, l.matches_played
    FROM player_lines l
    LEFT JOIN player_members d ON d.player_name = l.player_name AND d.country_name = l.country_name
),
player_totals AS (
    SELECT player_name, country_name,
           coalesce(sum(COLUMNS(['goals', 'assists', 'penalties', 'matches_played'])), 0)::bigint
    FROM player_lines WHERE player_name IS NOT NULL AND country_name IS NOT NULL
    GROUP BY ALL
),
named_teams AS (
    SELECT coalesce(m.canonical_name, t.team_country) AS country_name, goals, goals_against, shots,
           cards_yellow, cards_red, if(isnan(possession), NULL, possession) AS possession,
           if(isnan(avg_age), NULL, avg_age) AS avg_age,
           try_cast(possession::varchar AS decimal(5, 2)) AS possession_pct,
           try_cast(avg_age::varchar AS decimal(4, 1)) AS squad_age_avg
    FROM stg_teams t LEFT JOIN country_name_map m ON m.raw_name = t.team_country
),
team_facts AS (
    SELECT c.country_name, 2026 AS year, goals::int AS goals_for,
           goals_against::int AS goals_against, shots::int AS shots, possession_pct,
           cards_yellow::int AS yellow_cards, cards_red::int AS red_cards, squad_age_avg
    FROM named_teams t LEFT JOIN countries c ON c.country_name = t.country_name
    WHERE (possession IS NULL OR possession_pct IS NOT NULL)
      AND (avg_age IS NULL OR squad_age_avg IS NOT NULL)
      AND least(goals, goals_against, shots, cards_yellow, cards_red, 0) >= -2147483648
      AND greatest(goals, goals_against, shots, cards_yellow, cards_red, 0) <= 2147483647
),
named_scores AS (
    SELECT s.*, coalesce(m.canonical_name, s.team) AS country_name,
           round_even(winner, 4)::decimal(5, 4) AS published_winner,
           round_even(finalist, 4)::decimal(5, 4) AS published_finalist,
           round_even(semi_finalist, 4)::decimal(5, 4) AS published_semi_finalist,
           round_even(quarter_finalist, 4)::decimal(5, 4) AS published_quarter_finalist
    FROM model_scores s LEFT JOIN country_name_map m ON m.raw_name = s.team
),
latest_runs AS (
    SELECT * FROM named_scores
    QUALIFY scored_at = max(scored_at) OVER (PARTITION BY model_version, year)
),
chances AS (
    SELECT model_version, country_name, max(published_winner) AS champion,
           max(published_finalist) AS finalist, max(published_semi_finalist) AS semifinalist,
           max(published_quarter_finalist) AS quarterfinalist
    FROM latest_runs WHERE year = 2026 AND country_name IS NOT NULL
    GROUP BY ALL
),
known_chances AS (SELECT * FROM chances SEMI JOIN countries USING (country_name)),
outcomes AS (
    SELECT model_version, year,
           unnest(['winner', 'finalist', 'semi_finalist', 'quarter_finalist']) AS target,
           unnest([s.winner, s.finalist, s.semi_finalist, s.quarter_finalist]) AS score,
           unnest([t.winner, t.finalist, t.semi_finalist, t.quarter_finalist])
               IS NOT DISTINCT FROM 1 AS positive
    FROM latest_runs s JOIN named_train t ON t.version = s.year AND t.country_name = s.country_name
),
team_rows AS (
    SELECT 'train' AS frame, * FROM stg_train UNION ALL SELECT 'test', * FROM stg_test
),
feature_texts AS (
    FROM (
        SELECT frame, row_no, version,
               COLUMNS(* EXCLUDE (frame, row_no, version, team, continent, winner, finalist,
                                  semi_finalist, quarter_finalist))::varchar
        FROM team_rows
    ) UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (frame, row_no, version))))
),
feature_values AS (
    SELECT frame, row_no, version, feature,
           CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(cell AS double))
                THEN try_cast(cell AS double) END AS value
    FROM feature_texts
)
