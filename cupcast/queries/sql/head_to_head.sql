SELECT country_name AS country_a, opponent AS country_b, count(*) AS played,
       count(*) FILTER (scored > conceded) AS wins_a, count(*) FILTER (scored = conceded) AS draws,
       count(*) FILTER (scored < conceded) AS wins_b, sum(scored)::bigint AS goals_a,
       sum(conceded)::bigint AS goals_b, max(match_date) AS last_meeting
FROM sides WHERE country_name < opponent GROUP BY ALL
