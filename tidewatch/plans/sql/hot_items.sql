-- Most-bid auctions per one-hour window sliding every ten minutes, ties kept.
WITH e AS ({{auction_events}}),
b AS (SELECT bid.auction AS auction, epoch_us(bid.date_time) AS t FROM e WHERE event_type = 'bid' AND bid IS NOT NULL),
w AS (SELECT auction, unnest(range((t - 3600000000) // 600000000 + 1, t // 600000000 + 1)) * 600000000 AS ws FROM b),
c AS (SELECT ws, auction, count(*) AS bids FROM w GROUP BY ALL)
SELECT make_timestamp(ws) AS window_start, auction, bids FROM c
WHERE bids = (SELECT max(bids) FROM c c2 WHERE c2.ws = c.ws)
