WITH figures AS (
    SELECT country_name, unnest(['goals', 'possession', 'avg_age']) AS metric,
           unnest([goals_for, possession_pct, squad_age_avg]) AS figure
    FROM team_facts WHERE country_name IS NOT NULL
)
SELECT country_name, metric, value, field_mean, value / nullif(field_mean, 0) AS ratio_to_field
FROM (SELECT country_name, metric, avg(figure) AS value FROM figures GROUP BY ALL)
JOIN (SELECT metric, avg(figure) AS field_mean FROM figures GROUP BY ALL) USING (metric)
