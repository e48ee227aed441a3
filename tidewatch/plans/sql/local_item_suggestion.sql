-- Category-10 auctions whose seller lives in OR, ID or CA.
WITH e AS ({{auction_events}}),
p AS (SELECT person.id AS id, arg_min(person.name, event_id) AS name, arg_min(person.city, event_id) AS city,
             arg_min(person.state, event_id) AS state
      FROM e WHERE event_type = 'person' AND person IS NOT NULL GROUP BY person.id),
a AS (SELECT auction.id AS auction_id, arg_min(auction, event_id) AS first
      FROM e WHERE event_type = 'auction' AND auction IS NOT NULL GROUP BY auction.id)
SELECT a.auction_id, a.first.seller AS seller, p.name, p.city, p.state FROM a JOIN p ON p.id = a.first.seller WHERE a.first.category = 10 AND p.state IN ('OR', 'ID', 'CA')
