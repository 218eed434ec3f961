SELECT child_column, orphan_value, count(*) AS row_count
FROM (
    SELECT 'stg_players.team_country', country_name FROM named_players
    UNION ALL SELECT 'stg_teams.team_country', country_name FROM named_teams
    UNION ALL SELECT 'model_scores.team', country_name FROM named_scores
) AS children (child_column, orphan_value)
ANTI JOIN countries ON orphan_value = country_name
WHERE orphan_value IS NOT NULL GROUP BY ALL
UNION ALL
SELECT child_column, year::varchar, count(*)
FROM (
    SELECT 'stg_matches.year' AS child_column, year FROM stg_matches
    UNION ALL SELECT 'model_scores.year', year FROM model_scores
) ANTI JOIN stg_editions USING (year)
WHERE year != 2026 GROUP BY ALL
