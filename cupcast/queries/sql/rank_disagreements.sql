SELECT coalesce(canonical_name, team) AS country_name,
       min(rank) FILTER (source = 'field') AS field_rank,
       min(rank) FILTER (source = 'scoring') AS scoring_rank,
       min(rank) FILTER (source = 'fixture') AS fixture_rank,
       count(DISTINCT rank) AS distinct_ranks, max(rank) - min(rank) AS spread
FROM (
    SELECT 'field' AS source, team, world_rank AS rank FROM stg_field
    UNION ALL SELECT 'scoring', team, rank_pre_tournament FROM stg_test
    UNION ALL SELECT 'fixture', team1, team1_world_rank FROM stg_fixtures
    UNION ALL SELECT 'fixture', team2, team2_world_rank FROM stg_fixtures
) LEFT JOIN country_name_map ON raw_name = team
WHERE team IS NOT NULL GROUP BY ALL HAVING distinct_ranks > 1
