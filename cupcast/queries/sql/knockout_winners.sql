SELECT year, stage, home_country, away_country,
       CASE WHEN score1 != score2 THEN if(score1 > score2, home_country, away_country)
            WHEN home_named != away_named THEN if(home_named, home_country, away_country)
       END AS winner,
       CASE WHEN score1 != score2 THEN 'score' WHEN home_named != away_named THEN 'penalties'
            ELSE 'unknown' END AS decided_by
FROM (
    SELECT *,
           regexp_matches(notes, regexp_escape(team1) || ' win [0-9]+-[0-9]+ pens') AS home_named,
           regexp_matches(notes, regexp_escape(team2) || ' win [0-9]+-[0-9]+ pens') AS away_named
    FROM results WHERE lower(stage) != 'group stage'
)
