SELECT country_name, confederation, world_rank FROM countries
