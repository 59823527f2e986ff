"""SQL specifications of the queries in :mod:`roadpace.plans.intake`."""

from roadpace.plans.inputs_sql import (
    FEED_EVENTS,
    FILE_EVENTS,
    seconds,
    whole_seconds_between,
)

DECODE_FEED_EVENTS = f"""
WITH {FEED_EVENTS}
SELECT * EXCLUDE (topic, received_at) FROM detections
"""

UNUSABLE_FEED_MESSAGES = rf"""
WITH {FEED_EVENTS}
SELECT message_id, topic, received_at, payload,
       CASE WHEN payload IS NULL OR regexp_full_match(payload, '[ \t\r\n]*') THEN 'empty_payload'
            WHEN NOT well_formed THEN 'malformed_json'
            ELSE 'no_events' END AS reason
FROM envelopes
WHERE message_id NOT IN (SELECT message_id FROM detections)
"""

VALIDATE_CAMERA_EVENTS = f"""
WITH {FILE_EVENTS}
SELECT * EXCLUDE (batch_id) FROM tagged
"""

EVENT_LATENCY = f"""
WITH {FEED_EVENTS}
SELECT event_id, event_time,
       {whole_seconds_between("producer_sent_time", "received_at")} AS latency_seconds
FROM detections
"""

FEED_BATCH_GAPS = f"""
WITH {FEED_EVENTS},
arrived AS (
    SELECT topic, batch_id, lag(batch_id) OVER (PARTITION BY topic ORDER BY batch_id) AS previous
    FROM (SELECT DISTINCT topic, batch_id FROM envelopes WHERE batch_id IS NOT NULL)
)
SELECT topic, previous + 1 AS first_missing, batch_id - 1 AS last_missing,
       batch_id - 1 - previous AS missing_count
FROM arrived
WHERE missing_count > 0
"""

FEED_LATENESS = f"""
WITH {FEED_EVENTS},
messages AS (
    SELECT message_id,
           max(max(event_time)) OVER (
               PARTITION BY topic ORDER BY received_at, message_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS newest
    FROM valid
    GROUP BY topic, received_at, message_id
),
judged AS (
    SELECT topic, greatest(0, {seconds("event_time", "newest")}) AS lateness
    FROM valid JOIN messages USING (message_id)
)
SELECT topic, count(*) AS event_count,
       count(*) FILTER (lateness > 0) AS out_of_order,
       count(*) FILTER (lateness >= 60) AS late_1m,
       count(*) FILTER (lateness >= 300) AS late_5m,
       count(*) FILTER (lateness >= 3600) AS late_60m,
       max(lateness) AS max_lateness_seconds
FROM judged
GROUP BY topic
"""
