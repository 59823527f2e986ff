"""SQL specifications of the queries in :mod:`roadpace.plans.live`.

Jobs that join events across cameras may miss matches for late events, so no single query specifies
their output. Each has a ``_BOUNDS`` pair instead: a lower bound (required rows) and an upper bound
(allowed rows).
"""

from roadpace.plans.inputs_sql import (
    DETECTION,
    ENFORCED_ROAD,
    FEED_EVENTS,
    ON_TIME_EVENTS,
    REGISTRY,
    ROAD,
    STORED_VIOLATIONS,
    bucket_end,
    top_violators,
)
from roadpace.plans.intake_sql import EVENT_LATENCY
from roadpace.plans.traffic_sql import JOURNEYS

_SPEEDING = f"""{FEED_EVENTS},
speeding AS (
    SELECT *, event_time::DATE AS violation_date
    FROM valid JOIN cameras USING (camera_id)
    WHERE speed_reading > speed_limit
    QUALIFY 1 = row_number() OVER (
        PARTITION BY car_plate, camera_id, event_time, speed_reading
        ORDER BY received_at, message_id, event_no
    )
)"""

QUARANTINE_INVALID_STREAM = f"""
WITH {FEED_EVENTS}
SELECT DISTINCT * EXCLUDE (message_id, topic, received_at, event_no)
FROM tagged
WHERE invalid_reason IS NOT NULL
QUALIFY event_id IS NULL
     OR 1 = row_number() OVER (PARTITION BY event_id ORDER BY received_at, message_id, event_no)
"""

LATENCY_LOG_STREAM = EVENT_LATENCY

STREAM_DISTINCT_EVENTS = f"""
WITH {FEED_EVENTS}
SELECT event_id, camera_id, car_plate, event_time, speed_reading, received_at,
       event_time::DATE AS event_date
FROM valid
WINDOW same_id AS (PARTITION BY event_id ORDER BY received_at, message_id, event_no),
       same_content AS (
           PARTITION BY event_id, car_plate, camera_id, event_time, speed_reading
           ORDER BY received_at, message_id, event_no
       )
QUALIFY 1 = if(event_id IS NULL, row_number() OVER same_content, row_number() OVER same_id)
"""

STREAM_INSTANT_VIOLATIONS = f"""
WITH {_SPEEDING}
SELECT car_plate, camera_id, event_time, speed_reading, speed_limit,
       received_at AS first_received_at
FROM speeding
"""

STREAM_INTERVAL_STATS = f"""
WITH {_SPEEDING}
SELECT {bucket_end("event_time")} AS bucket_end, count(*) AS violation_count,
       avg(speed_reading) AS avg_speed, min(speed_reading) AS min_speed,
       max(speed_reading) AS max_speed
FROM speeding
GROUP BY ALL
"""

STREAM_SLIDING_TREND = f"""
WITH {_SPEEDING}
SELECT camera_id, {bucket_end("event_time")} + to_minutes(10 * ahead) AS window_end,
       count(*) AS violation_count, avg(speed_reading) AS avg_speed, max(speed_reading) AS max_speed
FROM (SELECT *, unnest(range(24)) AS ahead FROM speeding)
GROUP BY ALL
"""

STREAM_TOP_VIOLATORS = f"""
WITH {_SPEEDING}, {REGISTRY}
{top_violators("speeding")}
"""

STREAM_OFFENDER_ALERTS = f"""
WITH {_SPEEDING}
SELECT car_plate, violation_date, camera_id, event_time, speed_reading, received_at AS alerted_at
FROM speeding
WHERE car_plate <> 'NOREAD'
QUALIFY 3 = row_number() OVER (
    PARTITION BY car_plate, violation_date ORDER BY received_at, message_id, event_no
)
"""

STREAM_JOURNEYS = f"""
WITH {FEED_EVENTS}, {JOURNEYS}
SELECT * EXCLUDE (camera_count, max_speed, sped) FROM journeys
"""

STREAM_REGISTRATION_UPSERTS = f"""
WITH {REGISTRY}
SELECT line.line_no, line.car_plate, line.registration_date,
       CASE WHEN line.car_plate IS NULL THEN 'rejected'
            WHEN met.car_plate IS NULL THEN 'inserted'
            WHEN line.registration_date > coalesce(met.registration_date, '-infinity')
                THEN 'updated'
            ELSE 'ignored' END AS outcome,
       met.owner_name AS previous_owner_name, met.registration_date AS previous_date
FROM lines line
LEFT JOIN lines met
    ON met.car_plate = line.car_plate AND (met.export_no = 0 OR met.line_no < line.line_no)
WHERE line.export_no = 1
QUALIFY 1 = row_number() OVER (
    PARTITION BY line.line_no
    ORDER BY met.registration_date DESC NULLS LAST, met.export_no, met.line_no
)
"""

LAND_TOPICS_STREAM = f"""
WITH {FEED_EVENTS},
numbered AS (
    SELECT message_id,
           row_number() OVER (PARTITION BY topic ORDER BY received_at, message_id) AS message_no
    FROM feed_messages
)
SELECT topic, message_no, event_no, batch_id, camera_id, producer_id, event_id, car_plate,
       event_time, producer_sent_time, speed_reading
FROM detections JOIN numbered USING (message_id)
"""

STREAM_STORE_UPSERTS = f"""
WITH {_SPEEDING}, {STORED_VIOLATIONS},
offers AS (
    SELECT DISTINCT received_at, message_id, car_plate, event_time::DATE AS violation_date
    FROM valid JOIN cameras USING (camera_id)
    WHERE speed_reading > speed_limit
),
additions AS (
    SELECT message_id, car_plate, violation_date, count(*) AS added
    FROM speeding
    ANTI JOIN (
        SELECT car_plate, camera_id_start AS camera_id, timestamp_start AS event_time, speed_reading
        FROM stored
        WHERE violation_type = 'INSTANTANEOUS'
    ) USING (car_plate, camera_id, event_time, speed_reading)
    GROUP BY ALL
),
sizes AS (SELECT car_plate, violation_date, count(*) AS stored_size FROM stored GROUP BY ALL),
changes AS (
    SELECT message_id, car_plate, violation_date, coalesce(added, 0) AS added_count,
           coalesce(stored_size, 0) + sum(added_count) OVER (
               PARTITION BY car_plate, violation_date ORDER BY received_at, message_id
           )::BIGINT AS record_size
    FROM offers
    LEFT JOIN additions USING (message_id, car_plate, violation_date)
    LEFT JOIN sizes USING (car_plate, violation_date)
)
SELECT message_id, car_plate, violation_date,
       CASE added_count WHEN record_size THEN 'inserted' WHEN 0 THEN 'unchanged' ELSE 'updated' END
           AS outcome,
       added_count, record_size
FROM changes
"""


def _build_late_event_bounds(road_ctes: str, select_sql: str) -> tuple[str, ...]:
    return tuple(f"""
        WITH chosen AS (WITH {FEED_EVENTS}, {ON_TIME_EVENTS} SELECT * FROM {events_table}),
        valid AS (SELECT * FROM chosen), {road_ctes}, {DETECTION}, {STORED_VIOLATIONS}
        {select_sql}
        """ for events_table in ("punctual", "valid"))


def _build_unmatched_entries_query(entries_table: str, arrivals_table: str) -> str:
    return f"""
    WITH {FEED_EVENTS}, {ON_TIME_EVENTS}, {ROAD}
    SELECT DISTINCT car_plate, camera_id, event_time, camera_id_end AS expected_camera
    FROM {entries_table} entry JOIN segments ON camera_id = camera_id_start
    WHERE car_plate <> 'NOREAD' AND NOT EXISTS (
        FROM {arrivals_table} arrival
        WHERE arrival.car_plate = entry.car_plate AND arrival.camera_id = camera_id_end
          AND arrival.event_time BETWEEN entry.event_time AND entry.event_time + INTERVAL 10 MINUTE
    )
    """


ENFORCE_SPEED_STREAM_BOUNDS = _build_late_event_bounds(
    ENFORCED_ROAD, "SELECT * FROM found UNION SELECT * FROM stored"
)

ENFORCE_SPEED_RESTART_BOUNDS = _build_late_event_bounds(
    ENFORCED_ROAD, "SELECT * FROM found"
)

STREAM_PASSAGES_BOUNDS = _build_late_event_bounds(
    ROAD,
    """
    SELECT event_id_start, event_id_end, car_plate, camera_id_start, camera_id_end,
           timestamp_start, timestamp_end, speed_start, speed_end
    FROM pairs
    """,
)

STREAM_UNMATCHED_ENTRIES_BOUNDS = (
    _build_unmatched_entries_query("punctual", "valid"),
    _build_unmatched_entries_query("valid", "punctual"),
)
