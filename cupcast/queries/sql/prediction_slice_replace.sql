SELECT model_version, year, scored_at, team, published_winner AS win_probability
FROM latest_runs WHERE NOT (model_version = 'form_v1' AND year = 2026)
