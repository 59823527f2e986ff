"""DuckDB expressions and common table expressions (CTEs) shared by the SQL specifications.

All timestamps are timezone-naive UTC.
"""


def try_parse_timestamp(expr: str) -> str:
    """Return SQL that parses an ISO date or datetime as a UTC timestamp, or null if invalid."""
    trimmed = f"trim({expr}, ' ')"
    date_pattern = r"\d{4}-\d\d-\d\d"
    time_pattern = r"[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    return rf"""CASE
        WHEN {trimmed} LIKE '0000%' THEN NULL
        WHEN regexp_full_match({trimmed}, '{date_pattern}({time_pattern})?') THEN try_cast({trimmed} AS TIMESTAMP)
        WHEN regexp_full_match({trimmed}, '{date_pattern}{time_pattern}(Z|[+-]\d\d:\d\d)')
            THEN {to_utc(f"try_cast({trimmed} AS TIMESTAMPTZ)")}
    END"""


def try_parse_double(expr: str) -> str:
    """Return SQL that parses a decimal string as a double, or null if invalid or non-finite."""
    return rf"""CASE
        WHEN regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN {finite_or_null(f"try_cast({expr} AS DOUBLE)")}
    END"""


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a timezone-aware timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({timestamp}))"


def seconds(start: str, end: str) -> str:
    """Return SQL for the difference between two timestamps in fractional seconds."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def whole_seconds_between(start: str, end: str) -> str:
    """Return SQL for the seconds between two timestamps, truncating each to the second first."""
    return f"date_diff('second', date_trunc('second', {start}), date_trunc('second', {end}))"


def bucket_end(timestamp: str) -> str:
    """Return SQL for the end of the right-closed ten-minute bucket containing a timestamp."""
    bucket_start = (
        f"time_bucket(INTERVAL 10 MINUTE, {timestamp} - INTERVAL 1 MICROSECOND)"
    )
    return f"({bucket_start} + INTERVAL 10 MINUTE)"


def distance_km(left: str, right: str) -> str:
    """Return SQL for the haversine distance between two tables' ``latitude`` and ``longitude``."""
    return f"""(2 * 6371 * asin(sqrt(
        pow(sin((radians({right}.latitude) - radians({left}.latitude)) / 2), 2)
        + cos(radians({left}.latitude)) * cos(radians({right}.latitude))
        * pow(sin((radians({right}.longitude) - radians({left}.longitude)) / 2), 2))))"""


def camera_letter(camera_id: str) -> str:
    """Return SQL that maps camera IDs 1-26 to A-Z and casts any other ID to a string."""
    return f"if({camera_id} BETWEEN 1 AND 26, chr(64 + {camera_id}::INT), {camera_id}::VARCHAR)"


INVALID_REASON = """CASE
    WHEN car_plate IS NULL OR trim(car_plate, ' ') = '' THEN 'missing_car_plate'
    WHEN event_time IS NULL THEN 'invalid_timestamp'
    WHEN camera_id IS NULL OR camera_id NOT IN (SELECT camera_id FROM cameras)
        THEN 'unknown_camera_id'
    WHEN speed_reading < 0 THEN 'negative_speed'
END"""

_VALIDATED = f"""
tagged AS (SELECT *, {INVALID_REASON} AS invalid_reason FROM detections),
valid AS (SELECT * FROM tagged WHERE invalid_reason IS NULL),
readings AS (
    SELECT DISTINCT car_plate, camera_id, event_time, speed_reading, speed_limit
    FROM valid JOIN cameras USING (camera_id)
    WHERE speed_reading IS NOT NULL
),
sightings AS (
    SELECT DISTINCT car_plate, camera_id, event_time FROM valid WHERE car_plate <> 'NOREAD'
)"""

# Defines the `detections`, `tagged`, `valid`, `readings` and `sightings` CTEs over the camera files.
FILE_EVENTS = f"""
detections AS (
    SELECT event_id, batch_id, camera_id, car_plate,
           {try_parse_timestamp("event_time")} AS event_time,
           {try_parse_double("speed_reading")} AS speed_reading
    FROM camera_events
),{_VALIDATED}"""

# Defines `envelopes` and the same five CTEs as FILE_EVENTS over the feed messages.
FEED_EVENTS = f"""
parsed AS (
    SELECT message_id, topic, {to_utc("received_at")} AS received_at, payload,
           CASE WHEN json_valid(payload) THEN payload::JSON END AS body
    FROM feed_messages
),
envelopes AS (
    SELECT *,
           coalesce(json_type(body) = 'OBJECT', false) AS well_formed,
           CASE WHEN json_type(body, '$.batch_id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(body ->> '$.batch_id' AS BIGINT) END AS batch_id,
           CASE WHEN json_type(body, '$.camera_id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(body ->> '$.camera_id' AS BIGINT) END AS camera_id,
           body ->> '$.producer_id' AS producer_id,
           coalesce(json_extract(body, '$.events[*]'), []) AS elements
    FROM parsed
),
detections AS (
    SELECT message_id, topic, received_at, event_no::INT AS event_no,
           batch_id, camera_id, producer_id,
           element ->> '$.event_id' AS event_id,
           element ->> '$.car_plate' AS car_plate,
           {try_parse_timestamp("(element ->> '$.timestamp')")} AS event_time,
           {try_parse_timestamp("(element ->> '$.producer_sent_time')")} AS producer_sent_time,
           {try_parse_double("(element ->> '$.speed_reading')")} AS speed_reading
    FROM (
        SELECT * EXCLUDE (payload, body, elements),
               unnest(elements) AS element, generate_subscripts(elements, 1) AS event_no
        FROM envelopes
    )
),{_VALIDATED}"""

# Defines `punctual`: valid feed events under five minutes behind their topic's running max event time.
ON_TIME_EVENTS = """
punctual AS (
    SELECT * FROM valid
    QUALIFY event_time + INTERVAL 5 MINUTE > max(event_time) OVER (
        PARTITION BY topic ORDER BY received_at, message_id, event_no
    )
)"""

_SEGMENTS = f"""
placed AS (SELECT *, row_number() OVER (ORDER BY position_km, camera_id) AS place FROM limits),
segments AS (
    SELECT a.camera_id AS camera_id_start, b.camera_id AS camera_id_end,
           {distance_km("a", "b")} AS distance_km,
           a.speed_limit AS start_limit, b.speed_limit,
           coalesce(b.window_override, ceil(distance_km / b.speed_limit * 3600)) AS window_seconds
    FROM placed a JOIN placed b ON b.place = a.place + 1
)"""

# Defines `limits`, `placed` and `segments` using each camera's default speed limit.
ROAD = f"limits AS (SELECT *, NULL::DOUBLE AS window_override FROM cameras),{_SEGMENTS}"

# Defines the same CTEs as ROAD with the operator's overrides applied.
ENFORCED_ROAD = f"""
overrides AS (
    SELECT camera_id,
           {try_parse_double("speed_limit")} AS new_limit,
           {try_parse_double("window_seconds")} AS new_window
    FROM camera_overrides
),
limits AS (
    SELECT camera_id, latitude, longitude, position_km,
           if(new_limit > 0, new_limit, speed_limit) AS speed_limit,
           if(new_window > 0, new_window, NULL) AS window_override
    FROM cameras LEFT JOIN overrides USING (camera_id)
),{_SEGMENTS}"""

# Defines `pairs`, `speeding_pairs` and `found`. Requires `valid`, `limits` and `segments`.
DETECTION = f"""
pairs AS (
    SELECT a.event_id AS event_id_start, b.event_id AS event_id_end, a.car_plate,
           a.event_time AS timestamp_start, b.event_time AS timestamp_end,
           a.speed_reading AS speed_start, b.speed_reading AS speed_end, segments.*
    FROM valid a
    JOIN segments ON a.camera_id = camera_id_start
    JOIN valid b ON b.camera_id = camera_id_end AND b.car_plate = a.car_plate
    WHERE {seconds("a.event_time", "b.event_time")} BETWEEN 0 AND window_seconds
),
speeding_pairs AS (
    SELECT *, {whole_seconds_between("timestamp_start", "timestamp_end")} / 3600 AS travel_time_hours,
           distance_km / nullif(travel_time_hours, 0) AS avg_speed
    FROM pairs
    WHERE avg_speed > speed_limit
),
found AS (
    SELECT car_plate, event_time::DATE AS violation_date, 'INSTANTANEOUS' AS violation_type,
           camera_id AS camera_id_start, camera_id AS camera_id_end,
           event_time AS timestamp_start, event_time AS timestamp_end, speed_reading
    FROM valid JOIN limits USING (camera_id)
    WHERE speed_reading > speed_limit
    UNION
    SELECT car_plate, timestamp_start::DATE, 'AVERAGE', camera_id_start, camera_id_end,
           timestamp_start, timestamp_end, avg_speed
    FROM speeding_pairs
)"""

# Defines `stored`: the violation store flattened to one row per violation.
STORED_VIOLATIONS = f"""
stored AS (
    SELECT car_plate, violation_date, entry.violation_type,
           entry.camera_id_start, entry.camera_id_end,
           {to_utc("entry.timestamp_start")} AS timestamp_start,
           {to_utc("entry.timestamp_end")} AS timestamp_end,
           entry.speed_reading
    FROM (SELECT car_plate, violation_date, unnest(violations) AS entry FROM violation_records)
)"""

# Defines `lines` (both exports), `latest` (latest row per export and plate) and `vehicles`
# (`latest` filtered to the first export).
REGISTRY = f"""
lines AS (
    SELECT export_no, line_no, nullif(car_plate, '') AS car_plate,
           nullif(owner_name, '') AS owner_name, nullif(owner_addr, '') AS owner_addr,
           nullif(vehicle_type, '') AS vehicle_type,
           {try_parse_timestamp("registration_date")} AS registration_date
    FROM (
        SELECT 0 AS export_no, * FROM vehicle_registrations
        UNION ALL SELECT 1, * FROM registration_updates
    )
),
latest AS (
    SELECT * FROM lines
    WHERE car_plate IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY export_no, car_plate ORDER BY registration_date DESC NULLS LAST, line_no
    )
),
vehicles AS (SELECT * EXCLUDE (export_no, line_no) FROM latest WHERE export_no = 0)"""


def top_violators(violations_table: str) -> str:
    """Return a query for the top ten owners per date by violation count."""
    return f"""
    SELECT violation_date,
           row_number() OVER (
               PARTITION BY violation_date
               ORDER BY count(*) DESC, owner_name NULLS LAST, owner_addr NULLS LAST
           )::INT AS place,
           owner_name, owner_addr, count(*) AS total_violations
    FROM {violations_table} JOIN vehicles USING (car_plate)
    GROUP BY violation_date, owner_name, owner_addr
    QUALIFY place <= 10"""
