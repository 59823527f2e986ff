"""Reference SQL for the queries in :mod:`roadpace.plans.detection`."""

from roadpace.plans.inputs_sql import (
    DETECTION,
    ENFORCED_ROAD,
    FEED_EVENTS,
    FILE_EVENTS,
    INVALID_REASON,
    ON_TIME_EVENTS,
    ROAD,
    STORED_VIOLATIONS,
    camera_letter,
)

_NESTED_VIOLATIONS = """list_sort(list(struct_pack(
    violation_type, camera_id_start, camera_id_end, timestamp_start, timestamp_end, speed_reading
)))"""

ROAD_SEGMENTS = f"""
WITH {ENFORCED_ROAD}
SELECT * FROM segments
"""

INSTANT_VIOLATIONS = f"""
WITH {FILE_EVENTS}
SELECT event_id, car_plate, camera_id, event_time, speed_reading, speed_limit
FROM valid JOIN cameras USING (camera_id)
WHERE speed_reading > speed_limit
"""

MATCH_PASSAGES = f"""
WITH {FILE_EVENTS}, {ROAD}, {DETECTION}
SELECT event_id_start, event_id_end, car_plate, camera_id_start, camera_id_end,
       timestamp_start, timestamp_end, speed_start, speed_end
FROM pairs
"""

AVERAGE_SPEED_VIOLATIONS = f"""
WITH {FILE_EVENTS}, {ROAD}, {DETECTION}
SELECT event_id_start, event_id_end, car_plate, camera_id_start, camera_id_end,
       timestamp_start, timestamp_end, travel_time_hours, avg_speed, speed_limit
FROM speeding_pairs
"""

ALL_VIOLATIONS = f"""
WITH {FILE_EVENTS}, {ROAD}, {DETECTION}
SELECT * FROM found
"""

DAILY_VIOLATION_RECORDS = f"""
WITH {FILE_EVENTS}, {ROAD}, {DETECTION}
SELECT car_plate, violation_date, {_NESTED_VIOLATIONS} AS violations,
       count(*) FILTER (violation_type = 'INSTANTANEOUS') AS instant_count,
       count(*) FILTER (violation_type = 'AVERAGE') AS average_count
FROM found
GROUP BY car_plate, violation_date
"""

MERGED_DAILY_RECORDS = f"""
WITH {FILE_EVENTS}, {ROAD}, {DETECTION}, {STORED_VIOLATIONS}
SELECT car_plate, violation_date, {_NESTED_VIOLATIONS} AS violations, count(*) AS record_size
FROM (SELECT * FROM stored UNION SELECT * FROM found)
GROUP BY car_plate, violation_date
"""

BACKFILL_VIOLATION_STORE = f"""
WITH {FILE_EVENTS}, {ENFORCED_ROAD}, {DETECTION}, {STORED_VIOLATIONS}
SELECT *, count(*) OVER (PARTITION BY car_plate, violation_date) AS record_size
FROM (SELECT * FROM stored UNION SELECT * FROM found)
"""

LATE_VIOLATION_REPAIR = f"""
WITH {FEED_EVENTS}, {ENFORCED_ROAD}, {DETECTION}, {ON_TIME_EVENTS},
averages AS (SELECT * FROM found WHERE violation_type = 'AVERAGE')
SELECT * FROM averages
EXCEPT
SELECT v.*
FROM averages v
JOIN punctual a ON (a.car_plate, a.camera_id, a.event_time)
                 = (v.car_plate, v.camera_id_start, v.timestamp_start)
JOIN punctual b ON (b.car_plate, b.camera_id, b.event_time)
                 = (v.car_plate, v.camera_id_end, v.timestamp_end)
"""

EXPORT_VIOLATIONS = f"""
WITH {STORED_VIOLATIONS}
SELECT * FROM stored
"""

OVERRIDE_IMPACT = f"""
WITH {FILE_EVENTS},
base AS (WITH {ROAD}, {DETECTION} SELECT *, true AS in_base FROM found),
overridden AS (WITH {ENFORCED_ROAD}, {DETECTION} SELECT *, true AS in_override FROM found),
either AS (SELECT * FROM base NATURAL FULL JOIN overridden),
kinds AS (SELECT camera_id, unnest(['INSTANTANEOUS', 'AVERAGE']) AS kind FROM cameras)
SELECT camera_id, kind AS violation_type,
       count(in_base) AS base_count, count(in_override) AS override_count,
       count(in_override) FILTER (in_base IS NULL) AS added_count,
       count(in_base) FILTER (in_override IS NULL) AS removed_count
FROM kinds LEFT JOIN either ON camera_id_end = camera_id AND either.violation_type = kind
GROUP BY camera_id, kind
"""

CAMERA_EVADERS = f"""
WITH {FILE_EVENTS}, {ROAD}, {DETECTION},
judged AS (
    SELECT car_plate, camera_id_start, timestamp_start, timestamp_end, avg_speed,
           bool_and(coalesce(speed_start <= start_limit AND speed_end <= speed_limit, false))
               AS evasive
    FROM speeding_pairs
    WHERE car_plate <> 'NOREAD'
    GROUP BY ALL
)
SELECT car_plate, count(*) AS average_violations,
       count(*) FILTER (evasive) AS evasive_violations,
       count(DISTINCT camera_id_start) FILTER (evasive) AS segment_count,
       max(avg_speed) FILTER (evasive) AS max_avg_speed,
       max(timestamp_start) FILTER (evasive) AS last_evasion
FROM judged
GROUP BY car_plate
HAVING bool_or(evasive)
"""

REPLAY_QUARANTINE = f"""
WITH feed AS (WITH {FEED_EVENTS} SELECT * FROM tagged), {ENFORCED_ROAD},
senders AS (
    SELECT 'camera-events-' || {camera_letter("camera_id")} AS topic, camera_id AS sender
    FROM cameras
),
repaired AS (
    SELECT *, {INVALID_REASON} AS invalid_reason
    FROM (
        SELECT * EXCLUDE (sender, invalid_reason) REPLACE (coalesce(camera_id, sender) AS camera_id)
        FROM feed LEFT JOIN senders USING (topic)
        WHERE invalid_reason IS NOT NULL
    )
),
recovered AS (
    (
        WITH valid AS (
            FROM (FROM feed UNION ALL BY NAME FROM repaired) WHERE invalid_reason IS NULL
        ),
        {DETECTION} FROM found
    )
    EXCEPT (WITH valid AS (FROM feed WHERE invalid_reason IS NULL), {DETECTION} FROM found)
)
SELECT message_id, event_no, topic, event_id, camera_id, invalid_reason,
       count(*) FILTER (violation_type = 'INSTANTANEOUS' AND r.speed_reading = e.speed_reading)
           AS instant_count,
       count(*) FILTER (violation_type = 'AVERAGE') AS average_count
FROM repaired e
LEFT JOIN recovered r
    ON invalid_reason IS NULL AND r.car_plate = e.car_plate
    AND (camera_id = camera_id_start AND event_time = timestamp_start
         OR camera_id = camera_id_end AND event_time = timestamp_end)
GROUP BY ALL
"""
