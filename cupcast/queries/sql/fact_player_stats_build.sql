SELECT * FROM player_facts
