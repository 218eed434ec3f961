SELECT 'cont_' || continent AS indicator,
       row_number() OVER (ORDER BY continent)::int AS indicator_position,
       count(*) FILTER (frame = 'train') AS train_rows,
       count(*) FILTER (frame = 'test') AS test_rows
FROM team_rows WHERE continent IS NOT NULL GROUP BY continent
