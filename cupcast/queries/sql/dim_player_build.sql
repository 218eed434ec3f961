SELECT * FROM player_members
