SELECT frame, version, feature, count(*) AS row_count, count(*) - count(value) AS missing_values,
       count(*) FILTER (value = 0) AS zero_values, avg(value) AS mean_value,
       stddev_pop(value) AS stddev_value
FROM feature_values GROUP BY ALL
