-- Distinct events with type, time, entity id and validity.
WITH e AS ({{auction_events}})
SELECT event_id, event_type, event_time,
       CASE WHEN event_type = 'person' AND person IS NOT NULL THEN person.id
            WHEN event_type = 'auction' AND auction IS NOT NULL THEN auction.id
            WHEN event_type = 'bid' AND bid IS NOT NULL THEN bid.auction END AS entity_id,
       coalesce((event_type = 'person' AND person IS NOT NULL) OR (event_type = 'auction' AND auction IS NOT NULL)
                OR (event_type = 'bid' AND bid IS NOT NULL), false) AS valid
FROM e
