-- People who open an auction within twelve hours of registering.
WITH e AS ({{auction_events}}),
p AS (SELECT event_id, person.* FROM e WHERE event_type = 'person' AND person IS NOT NULL),
a AS (SELECT auction.* FROM e WHERE event_type = 'auction' AND auction IS NOT NULL),
pairs AS (SELECT p.id, a.id AS aid, a.date_time AS opened FROM p JOIN a ON a.seller = p.id
          WHERE a.date_time >= p.date_time AND a.date_time < p.date_time + INTERVAL 12 HOUR),
n AS (SELECT id, arg_min(name, (date_time, event_id)) AS name FROM p GROUP BY id)
SELECT pairs.id AS person_id, any_value(n.name) AS name, count(DISTINCT aid) AS auctions, min(opened) AS first_auction_time
FROM pairs JOIN n USING (id) GROUP BY pairs.id
