SELECT * FROM team_facts
