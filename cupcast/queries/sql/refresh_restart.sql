SELECT c.country_name,
       (SELECT count(*) FROM match_facts WHERE home_country = c.country_name) AS home_matches,
       (SELECT count(*) FROM match_facts WHERE away_country = c.country_name) AS away_matches,
       greatest(
           (SELECT max(match_date) FROM match_facts WHERE home_country = c.country_name),
           (SELECT max(match_date) FROM match_facts WHERE away_country = c.country_name)
       ) AS last_match_date
FROM countries c
