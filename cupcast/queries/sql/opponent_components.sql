WITH RECURSIVE links AS (
    SELECT home_country AS a, away_country AS b FROM named_matches
    UNION SELECT away_country, home_country FROM named_matches
),
-- Only a name that comes before all its opponents' can be the first of a component.
reached AS (
    SELECT a AS country_name, a AS origin FROM links WHERE a IS NOT NULL
    GROUP BY a HAVING coalesce(a <= min(b), true)
    UNION SELECT b, origin FROM reached JOIN links ON a = country_name WHERE b > origin
)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size
FROM (SELECT country_name, min(origin) AS component FROM reached GROUP BY ALL)
