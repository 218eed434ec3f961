SELECT year::int AS year, host AS host_nation, champion, runner_up,
       try_cast(goals AS int) AS total_goals, attendance
FROM stg_editions WHERE try_cast(year AS int) IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY year ORDER BY host, champion, runner_up, total_goals, attendance
) = 1
UNION ALL
SELECT 2026, 'United States / Mexico / Canada', NULL, NULL, NULL, NULL
WHERE NOT EXISTS (FROM stg_editions WHERE year = 2026)
