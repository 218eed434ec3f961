SELECT model_version, year, scored_at, team, published_winner AS champion,
       published_finalist AS finalist, published_semi_finalist AS semifinalist,
       published_quarter_finalist AS quarterfinalist
FROM latest_runs
