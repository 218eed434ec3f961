SELECT row_no, t.team AS team_before, if(t.team LIKE 'Tesa%o', 'Tesaçao', t.team) AS team,
       coalesce(t.team LIKE 'Tesa%o' AND t.team != 'Tesaçao', false) AS repaired
FROM stg_test t
