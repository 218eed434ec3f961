SELECT model_version, target, count(*) AS editions, avg(loss) AS log_loss,
       avg(error) AS brier_score
FROM (
    SELECT model_version, target, year,
           avg(-ln(greatest(if(positive, score, 1 - score), 1e-15))) AS loss,
           avg((score - positive::int) ** 2) AS error
    FROM outcomes GROUP BY ALL
)
GROUP BY ALL
