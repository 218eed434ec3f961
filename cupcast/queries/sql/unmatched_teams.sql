WITH mended AS (SELECT row_no, team, if(team LIKE 'Tesa%o', 'Tesaçao', team) AS name FROM stg_test)
SELECT row_no, team, coalesce(m.canonical_name, name) AS canonical_name
FROM mended LEFT JOIN country_name_map m ON m.raw_name = name
WHERE NOT EXISTS (FROM countries WHERE country_name = coalesce(m.canonical_name, name))
