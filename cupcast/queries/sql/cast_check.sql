WITH counts AS (
    SELECT 'stg_matches' AS table_name, unnest(['score1', 'score2']) AS column_name,
           unnest([score1, score2])::double AS given
    FROM stg_matches
    UNION ALL
    SELECT 'stg_players', unnest(['goals', 'assists', 'pens_made', 'games']),
           unnest([goals, assists, pens_made, games])
    FROM named_players
),
conversions AS (
    SELECT *, try_cast(round_even(given, 0) AS int)::double AS kept FROM counts
    UNION ALL
    SELECT 'stg_teams', unnest(['possession', 'avg_age']), unnest([possession, avg_age]),
           unnest([possession_pct::double, squad_age_avg::double])
    FROM named_teams
    UNION ALL
    SELECT 'stg_matches', 'date', length(date), length(match_date::varchar) FROM named_matches
),
checked AS (
    SELECT 'stg_matches' AS table_name, unnest(['date', 'score1', 'score2']) AS column_name
    UNION ALL SELECT 'stg_players', unnest(['goals', 'assists', 'pens_made', 'games'])
    UNION ALL SELECT 'stg_teams', unnest(['possession', 'avg_age'])
)
SELECT table_name, column_name, count(c.column_name) - count(given) AS missing_values,
       count(given) - count(kept) AS refused_values,
       count(*) FILTER (kept != given) AS rounded_values,
       count(*) FILTER (kept = given) AS exact_values
FROM checked LEFT JOIN conversions c USING (table_name, column_name) GROUP BY ALL
