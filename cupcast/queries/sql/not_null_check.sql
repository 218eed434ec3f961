SELECT checked_column, row_count, row_count - filled AS null_rows, row_count = filled AS passed
FROM (
    SELECT 'stg_field.team', count(*), count(team) FROM stg_field
    UNION ALL SELECT 'stg_players.player', count(*), count(player) FROM stg_players
    UNION ALL SELECT 'stg_editions.year', count(*), count(year) FROM stg_editions
    UNION ALL SELECT 'country_name_map.raw_name', count(*), count(raw_name) FROM country_name_map
    UNION ALL
    SELECT 'country_name_map.canonical_name', count(*), count(canonical_name) FROM country_name_map
) AS counts (checked_column, row_count, filled)
