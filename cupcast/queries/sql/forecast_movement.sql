SELECT *, lag(scored_at) OVER in_time AS previous_scored_at,
       (win_probability - lag(win_probability) OVER in_time)::decimal(5, 4) AS probability_change
FROM (
    SELECT model_version, year, country_name, scored_at, max(published_winner) AS win_probability
    FROM named_scores WHERE team IS NOT NULL GROUP BY ALL
)
WINDOW in_time AS (PARTITION BY model_version, year, country_name ORDER BY scored_at)
