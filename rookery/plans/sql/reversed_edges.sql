SELECT pd.id AS src, ps.id AS dst, event, winner, white, black
FROM edges JOIN player_ids ps ON ps.name = s JOIN player_ids pd ON pd.name = d
