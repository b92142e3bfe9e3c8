SELECT name, id FROM player_ids
