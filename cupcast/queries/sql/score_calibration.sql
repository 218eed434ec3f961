SELECT model_version, target, least(floor(score * 10), 9)::int AS bin, count(*) AS pairs,
       count(*) FILTER (positive) AS positives, avg(score) AS mean_score,
       avg(positive::int) AS observed_rate
FROM outcomes GROUP BY ALL
