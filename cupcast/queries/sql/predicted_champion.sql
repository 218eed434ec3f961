SELECT model_version, country_name, champion AS win_probability,
       count(*) OVER (PARTITION BY model_version, champion) AS tied_countries,
       (champion - lead(champion) OVER best_first)::decimal(5, 4) AS margin
FROM known_chances
WINDOW best_first AS (PARTITION BY model_version ORDER BY champion DESC, country_name)
QUALIFY row_number() OVER best_first = 1
