SELECT *,
       rank() OVER (ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC)
           AS table_rank
FROM (
    SELECT country_name, count(*) AS played, count(*) FILTER (scored > conceded) AS won,
           count(*) FILTER (scored = conceded) AS drawn,
           count(*) FILTER (scored < conceded) AS lost,
           sum(scored)::bigint AS goals_for, sum(conceded)::bigint AS goals_against,
           3 * won + drawn AS points
    FROM sides GROUP BY country_name
)
