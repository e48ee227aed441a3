-- Mean winning price of closed auctions per category.
WITH e AS ({{auction_events}}),
a AS (SELECT event_id, auction.* FROM e WHERE event_type = 'auction' AND auction IS NOT NULL),
b AS (SELECT bid.* FROM e WHERE event_type = 'bid' AND bid IS NOT NULL),
w AS (SELECT a.event_id, a.category, max(b.price) AS win FROM a JOIN b ON b.auction = a.id
      WHERE b.date_time >= a.date_time AND b.date_time < a.expires AND b.price >= a.reserve GROUP BY ALL)
SELECT category, count(*) AS auctions, avg(win) AS average_price FROM w GROUP BY category
