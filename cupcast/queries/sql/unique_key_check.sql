SELECT * FROM (
    SELECT 'country' AS rule, country_name AS key_value, count(*) AS row_count,
           count(DISTINCT (confederation, world_rank)) AS variants
    FROM named_field GROUP BY ALL
    UNION ALL
    SELECT 'edition', year::varchar, count(*),
           count(DISTINCT (host, champion, runner_up, goals, attendance))
    FROM stg_editions GROUP BY ALL
    UNION ALL
    SELECT 'alias', raw_name, count(*), count(DISTINCT canonical_name)
    FROM country_name_map GROUP BY ALL
)
WHERE key_value IS NOT NULL AND row_count > 1
