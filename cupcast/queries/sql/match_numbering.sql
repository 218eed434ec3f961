SELECT row_number() OVER (ORDER BY year, date, team1, team2, score1, score2) AS match_no,
       year, date, team1, team2, score1, score2
FROM stg_matches
