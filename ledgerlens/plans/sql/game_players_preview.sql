SELECT id, payer, race_id, class_id, loc_id, registered_dt FROM players ORDER BY id LIMIT 5
