SELECT * FROM (
    SELECT model_version, year, team,
           unnest(['winner', 'finalist', 'semi_finalist']) AS later_stage,
           unnest([winner, finalist, semi_finalist]) AS later_score,
           unnest([finalist, semi_finalist, quarter_finalist]) AS earlier_score
    FROM latest_runs
)
WHERE later_score > earlier_score
