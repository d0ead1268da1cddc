-- DuckDB reference query over views geo_events, geo_cities, event_feed.
WITH dm AS (
    SELECT event.message_id AS message_id, event.message_from AS sender, event.message_to AS recipient,
           COALESCE(event.message_ts, event.datetime) AS sent_at
    FROM geo_events
    WHERE event.message_from IS NOT NULL AND event.message_to IS NOT NULL
      AND event.message_from <> event.message_to AND COALESCE(event.message_ts, event.datetime) IS NOT NULL
),
r AS (
    SELECT d.*, (SELECT arg_min((x.message_id, x.sent_at), (x.sent_at, x.message_id)) FROM dm x
                 WHERE x.sender = d.recipient AND x.recipient = d.sender AND x.sent_at > d.sent_at) AS rep
    FROM dm d
)
SELECT message_id, sender, recipient, sent_at, rep[1] AS reply_id, rep[2] AS replied_at,
       date_diff('microsecond', sent_at, rep[2]) / 1e6 AS response_seconds
FROM r
