SELECT model_version,
       row_number() OVER (PARTITION BY model_version ORDER BY winner DESC, team)::int AS place,
       team, winner,
       winner / nullif(sum(winner) OVER (PARTITION BY model_version), 0) AS winner_share
FROM latest_runs WHERE year = 2026 QUALIFY place <= 10
