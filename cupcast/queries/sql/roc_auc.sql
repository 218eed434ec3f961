-- The rank-sum form of the area, with tied scores at their mean rank.
SELECT model_version, year, target, count(*) FILTER (positive) AS positives,
       count(*) FILTER (NOT positive) AS negatives,
       (sum(mean_rank) FILTER (positive) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
    FROM outcomes WINDOW by_score AS (PARTITION BY model_version, year, target ORDER BY score)
)
GROUP BY model_version, year, target
