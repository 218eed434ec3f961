SELECT model_version, 2026 AS year, country_name,
       unnest(['champion', 'finalist', 'semifinalist', 'quarterfinalist']) AS predicted_stage,
       unnest([published_winner, published_finalist, published_semi_finalist,
               published_quarter_finalist]) AS win_probability
FROM latest_runs r SEMI JOIN countries USING (country_name)
WHERE r.year = 2026
