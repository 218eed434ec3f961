WITH field AS (SELECT DISTINCT country_name FROM named_field WHERE country_name IS NOT NULL),
strays AS (
    SELECT stray_name, count(*) AS appearances
    FROM (SELECT unnest([home_country, away_country]) AS stray_name FROM named_matches)
    WHERE stray_name NOT IN (FROM field) GROUP BY ALL
),
folded AS (
    SELECT *, lower(trim(stray_name, ' ')) AS s, lower(trim(country_name, ' ')) AS f
    FROM strays
    JOIN field ON abs(length(trim(stray_name, ' ')) - length(trim(country_name, ' '))) <= 1
),
-- levenshtein() counts bytes, of which a letter has up to four, so it only narrows the search.
near AS (
    SELECT *, (s != f)::int AS distance FROM (FROM folded WHERE levenshtein(s, f) <= 4)
    WHERE list_bool_or([
        s[:i] = f[:i] AND (s[i + 2:] = f[i + 2:] OR s[i + 1:] = f[i + 2:] OR s[i + 2:] = f[i + 1:])
        FOR i IN range(length(s) + 1)
    ])
)
SELECT stray_name, first(country_name ORDER BY distance, country_name) AS suggested_name,
       min(distance) AS distance, count(*) AS candidates, appearances
FROM near GROUP BY ALL
