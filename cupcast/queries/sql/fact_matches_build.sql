SELECT * FROM match_facts
