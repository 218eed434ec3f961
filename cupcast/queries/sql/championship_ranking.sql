SELECT model_version, country_name, champion AS win_probability,
       rank() OVER (PARTITION BY model_version ORDER BY champion DESC) AS title_rank
FROM known_chances
