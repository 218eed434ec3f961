SELECT * EXCLUDE (venue, notes) FROM match_facts
