SELECT DISTINCT ON (event_id) * FROM auction_events ORDER BY event_id
