WITH cells AS (
    SELECT column_name, if(isfinite(cell), cell, NULL) AS value
    FROM (SELECT COLUMNS(* EXCLUDE (team, team_country))::double FROM stg_teams)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(cells.column_name) - count(value) AS missing_values,
       count(DISTINCT value) AS distinct_values, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value
FROM (DESCRIBE SELECT * EXCLUDE (team, team_country) FROM stg_teams)
LEFT JOIN cells USING (column_name) GROUP BY ALL
