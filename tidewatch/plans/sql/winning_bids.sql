-- The best counting bid of every auction that has closed by the last event.
WITH e AS ({{auction_events}}),
a AS (SELECT event_id, auction.* FROM e WHERE event_type = 'auction' AND auction IS NOT NULL AND auction.expires <= (SELECT max(event_time) FROM e)),
b AS (SELECT event_id AS bid_event_id, bid.* FROM e WHERE event_type = 'bid' AND bid IS NOT NULL)
SELECT a.event_id, a.id AS auction_id, a.category, a.expires, count(*) AS bids,
       arg_min(b.bid_event_id, (-b.price, b.date_time, b.bid_event_id)) AS bid_event_id,
       arg_min(b.bidder, (-b.price, b.date_time, b.bid_event_id)) AS bidder, max(b.price) AS price
FROM a JOIN b ON b.auction = a.id AND a.date_time <= b.date_time AND b.date_time < a.expires AND b.price >= a.reserve
GROUP BY a.event_id, a.id, a.category, a.expires
