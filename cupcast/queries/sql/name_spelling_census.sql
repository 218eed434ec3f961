WITH spellings AS (
    SELECT 'stg_field.team' AS source_column, team AS raw_name FROM stg_field
    UNION ALL SELECT 'stg_train.team', team FROM stg_train
    UNION ALL SELECT 'stg_test.team', team FROM stg_test
    UNION ALL SELECT 'stg_matches.team1', team1 FROM stg_matches
    UNION ALL SELECT 'stg_matches.team2', team2 FROM stg_matches
    UNION ALL SELECT 'stg_players.team_country', team_country FROM stg_players
    UNION ALL SELECT 'stg_teams.team_country', team_country FROM stg_teams
)
SELECT source_column, raw_name, coalesce(m.canonical_name, raw_name) AS canonical_name,
       CASE WHEN m.canonical_name = raw_name THEN 'identity'
            WHEN m.canonical_name != raw_name THEN 'renamed' ELSE 'unlisted' END AS mapping,
       count(*) AS row_count
FROM spellings LEFT JOIN country_name_map m USING (raw_name)
WHERE raw_name IS NOT NULL GROUP BY ALL
