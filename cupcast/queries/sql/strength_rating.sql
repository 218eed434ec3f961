-- Each step halves the error, so sixty of them reach the precision of a double.
WITH RECURSIVE records AS (
    SELECT country_name, count(*) AS played,
           avg(3 * (scored > conceded)::int + (scored = conceded)::int) AS points_per_match
    FROM sides GROUP BY ALL
),
ratings AS (
    SELECT 0 AS step, country_name, 0::double AS rating FROM records
    UNION ALL
    SELECT step + 1, country_name, 1 + points_per_match + avg(o.rating) / 2
    FROM records JOIN sides USING (country_name)
    JOIN (SELECT step, country_name AS opponent, rating FROM ratings) o USING (opponent)
    WHERE step < 60 GROUP BY step, country_name, points_per_match
)
SELECT records.*, rating FROM records JOIN ratings USING (country_name) WHERE step = 60
