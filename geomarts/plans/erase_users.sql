-- DuckDB reference query over view geo_events: rows per date that users who were silent
-- for 30 days sent (removed), and others that they received (redacted).
WITH ev AS (
    SELECT unnest(event), date FROM geo_events
),
idle AS (
    SELECT COALESCE(message_from, reaction_from, subscription_user) AS id
    FROM ev WHERE id IS NOT NULL GROUP BY id
    HAVING date_diff('day', CAST(max(COALESCE(datetime, message_ts)) AS DATE), (SELECT max(date) FROM ev)) >= 30
),
marked AS (
    SELECT date,
           COALESCE(message_from IN (FROM idle), false) OR COALESCE(reaction_from IN (FROM idle), false)
               OR COALESCE(subscription_user IN (FROM idle), false) OR COALESCE(registration_user IN (FROM idle), false) AS acted,
           COALESCE(message_to IN (FROM idle), false) AS received
    FROM ev
)
SELECT date, count(*) AS rows_read, count_if(acted)::BIGINT AS removed, count_if(received AND NOT acted)::BIGINT AS redacted,
       count_if(NOT acted)::BIGINT AS rows_written
FROM marked GROUP BY date
