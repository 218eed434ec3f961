SELECT model_version,
       row_number() OVER (PARTITION BY model_version ORDER BY champion DESC, country_name)::int
           AS place,
       country_name, champion, finalist, semifinalist, quarterfinalist
FROM known_chances QUALIFY place <= 10
