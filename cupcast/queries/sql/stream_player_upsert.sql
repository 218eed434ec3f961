SELECT player AS player_name, country_name, club, games, goals, assists, pens_made
FROM named_players WHERE player IS NOT NULL AND country_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY player, country_name
    ORDER BY games DESC, goals DESC, assists DESC, pens_made DESC, club DESC
) = 1
