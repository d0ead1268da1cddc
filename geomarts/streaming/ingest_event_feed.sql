-- DuckDB reference query over views geo_events, geo_cities, event_feed.
WITH parsed AS (
    SELECT feed_offset, feed_partition, ingest_ts, payload,
           CASE
               WHEN NOT COALESCE(json_valid(payload) AND ltrim(payload) LIKE '{%', false) THEN 'malformed_json'
               WHEN COALESCE(json_type(payload, '$.event'), 'NULL') <> 'OBJECT' THEN 'missing_event'
               WHEN NOT COALESCE(regexp_full_match(json_extract_string(payload, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                        AND TRY_STRPTIME(json_extract_string(payload, '$.date'), '%Y-%m-%d') IS NOT NULL, false)
                   THEN 'bad_date'
           END AS reason
    FROM event_feed
),
valid AS (
    SELECT p.feed_offset, p.ingest_ts, p.payload,
           CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.event.message_id')), '-?[0-9]+') THEN TRY_CAST(trim(json_extract_string(payload, '$.event.message_id')) AS BIGINT) END AS message_id,
           CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.event.message_from')), '-?[0-9]+') THEN TRY_CAST(trim(json_extract_string(payload, '$.event.message_from')) AS BIGINT) END AS message_from,
           CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.event.message_to')), '-?[0-9]+') THEN TRY_CAST(trim(json_extract_string(payload, '$.event.message_to')) AS BIGINT) END AS message_to,
           CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.event.message_channel_to')), '-?[0-9]+') THEN TRY_CAST(trim(json_extract_string(payload, '$.event.message_channel_to')) AS BIGINT) END AS message_channel_to,
           CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.event.message_ts')), '([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)Z?') THEN TRY_CAST(regexp_replace(trim(json_extract_string(payload, '$.event.message_ts')), '([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)Z?', '\1 \2') AS TIMESTAMP) END AS message_ts,
           json_extract_string(payload, '$.event.message_body') AS message_body,
           CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.event.reaction_from')), '-?[0-9]+') THEN TRY_CAST(trim(json_extract_string(payload, '$.event.reaction_from')) AS BIGINT) END AS reaction_from,
           json_extract_string(payload, '$.event.reaction_type') AS reaction_type,
           CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.event.subscription_user')), '-?[0-9]+') THEN TRY_CAST(trim(json_extract_string(payload, '$.event.subscription_user')) AS BIGINT) END AS subscription_user,
           CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.event.subscription_channel')), '-?[0-9]+') THEN TRY_CAST(trim(json_extract_string(payload, '$.event.subscription_channel')) AS BIGINT) END AS subscription_channel,
           CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.event.registration_user')), '-?[0-9]+') THEN TRY_CAST(trim(json_extract_string(payload, '$.event.registration_user')) AS BIGINT) END AS registration_user,
           CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.event.datetime')), '([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)Z?') THEN TRY_CAST(regexp_replace(trim(json_extract_string(payload, '$.event.datetime')), '([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?)Z?', '\1 \2') AS TIMESTAMP) END AS datetime,
           json_extract_string(payload, '$.event_type') AS event_type,
           TRY_CAST(replace(trim(json_extract_string(payload, '$.lat')), ',', '.') AS DOUBLE) AS lat,
           TRY_CAST(replace(trim(json_extract_string(payload, '$.lon')), ',', '.') AS DOUBLE) AS lon,
           CAST(json_extract_string(payload, '$.date') AS DATE) AS date
    FROM parsed p WHERE reason IS NULL
),
kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY payload ORDER BY feed_offset) AS rn FROM valid
    ) WHERE rn = 1
)
SELECT feed_offset, message_id, message_from, message_to, message_channel_to, message_ts, message_body, reaction_from, reaction_type, subscription_user, subscription_channel, registration_user, datetime, event_type, lat, lon, date FROM kept
