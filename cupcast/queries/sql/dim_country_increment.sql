SELECT row_number() OVER (ORDER BY batch, country_name) AS country_id, country_name, confederation,
       world_rank, batch
FROM countries
