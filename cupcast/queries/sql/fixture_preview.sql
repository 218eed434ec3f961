WITH fixtures AS (
    SELECT stage,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date >= '0001'
                THEN try_cast(date AS date) END AS match_date,
           coalesce(h.canonical_name, team1) AS home_country,
           coalesce(a.canonical_name, team2) AS away_country
    FROM stg_fixtures
    LEFT JOIN country_name_map h ON h.raw_name = team1
    LEFT JOIN country_name_map a ON a.raw_name = team2
),
past AS (
    SELECT country_name, opponent, count(*) AS played, count(*) FILTER (scored > conceded) AS won,
           count(*) FILTER (scored < conceded) AS lost
    FROM sides WHERE year < 2026 GROUP BY ALL
)
SELECT f.*, h.champion AS home_probability, a.champion AS away_probability,
       coalesce(played, 0) AS meetings, coalesce(won, 0) AS home_wins,
       coalesce(lost, 0) AS away_wins
FROM fixtures f
LEFT JOIN chances h ON h.model_version = 'form_v2' AND h.country_name = home_country
LEFT JOIN chances a ON a.model_version = 'form_v2' AND a.country_name = away_country
LEFT JOIN past p ON p.country_name = home_country AND p.opponent = away_country
