"""Reference SQL for the queries in :mod:`roadpace.plans.cameras`."""

from roadpace.plans.inputs_sql import FILE_EVENTS, ROAD, distance_km, seconds

CAMERA_DATA_QUALITY = f"""
WITH {FILE_EVENTS}
SELECT camera_id, event_time::DATE AS event_date, count(*) AS row_count,
       count(*) FILTER (invalid_reason IS NULL) AS valid_count,
       count(*) FILTER (invalid_reason = 'missing_car_plate') AS missing_car_plate,
       count(*) FILTER (invalid_reason = 'invalid_timestamp') AS invalid_timestamp,
       count(*) FILTER (invalid_reason = 'unknown_camera_id') AS unknown_camera_id,
       count(*) FILTER (invalid_reason = 'negative_speed') AS negative_speed,
       count(*) FILTER (invalid_reason IS NULL AND car_plate = 'NOREAD') AS unread_plates,
       count(*) FILTER (invalid_reason IS NULL AND speed_reading IS NULL) AS missing_speeds,
       count(event_id) - count(DISTINCT event_id) AS repeated_ids
FROM tagged
GROUP BY ALL
"""

CAMERA_OUTAGES = f"""
WITH {FILE_EVENTS}, {ROAD},
seen AS (SELECT DISTINCT car_plate, camera_id, event_time, place FROM valid NATURAL JOIN placed),
gaps AS (
    SELECT camera_id, place,
           lag(event_time) OVER (PARTITION BY camera_id ORDER BY event_time) AS silent_from,
           event_time AS silent_until
    FROM seen
    QUALIFY silent_until > silent_from + INTERVAL 60 MINUTE
)
SELECT camera_id, silent_from, silent_until,
       {seconds("silent_from", "silent_until")} AS silent_seconds,
       (SELECT count(*) FROM seen
        WHERE abs(seen.place - gaps.place) = 1
          AND event_time > silent_from AND event_time < silent_until) AS neighbour_sightings
FROM gaps
"""

CAMERA_CAPTURE_RATES = f"""
WITH {FILE_EVENTS}, {ROAD},
seen AS (SELECT car_plate, event_time, place FROM sightings NATURAL JOIN placed),
transits AS (
    SELECT a.car_plate, a.place + 1 AS place, a.event_time AS entered, min(b.event_time) AS exited
    FROM seen a
    JOIN seen b ON b.car_plate = a.car_plate AND b.place = a.place + 2
               AND b.event_time > a.event_time
    GROUP BY ALL
    HAVING exited <= entered + INTERVAL 10 MINUTE
),
judged AS (
    SELECT place, EXISTS (
        FROM seen
        WHERE seen.car_plate = transits.car_plate AND seen.place = transits.place
          AND event_time BETWEEN entered AND exited
    ) AS captured
    FROM transits
)
SELECT camera_id, count(captured) AS transit_count, count(*) FILTER (captured) AS captured_count,
       captured_count / nullif(transit_count, 0) AS capture_rate
FROM placed LEFT JOIN judged USING (place)
WHERE place > 1 AND place < (SELECT count(*) FROM cameras)
GROUP BY camera_id
"""

CLONED_PLATE_SUSPECTS = f"""
WITH {FILE_EVENTS},
moves AS (
    SELECT car_plate, camera_id AS camera_id_from, event_time AS time_from,
           lead(camera_id) OVER history AS camera_id_to, lead(event_time) OVER history AS time_to
    FROM sightings
    WINDOW history AS (PARTITION BY car_plate ORDER BY event_time, camera_id)
)
SELECT moves.*, {distance_km("a", "b")} AS distance_km,
       {seconds("time_from", "time_to")} AS gap_seconds,
       distance_km * 3600 / nullif(gap_seconds, 0) AS implied_speed
FROM moves
JOIN cameras a ON a.camera_id = camera_id_from
JOIN cameras b ON b.camera_id = camera_id_to
WHERE distance_km * 3600 > 300 * gap_seconds
"""

MISREAD_PLATE_CANDIDATES = f"""
WITH {FILE_EVENTS},
registered AS (SELECT DISTINCT car_plate FROM vehicle_registrations WHERE car_plate <> ''),
unknown AS (
    SELECT car_plate, count(*) AS sighting_count
    FROM sightings ANTI JOIN registered USING (car_plate)
    GROUP BY car_plate
),
-- Each plate cut in two, with one character or none left out at the cut.
cuts AS (
    SELECT car_plate, sighting_count,
           left(car_plate, kept) AS head, substr(car_plate, kept + left_out + 1) AS tail
    FROM (
        SELECT *, unnest([0, 1]) AS left_out
        FROM (
            SELECT *, unnest(generate_series(0, length(car_plate))) AS kept
            FROM (FROM unknown UNION ALL BY NAME FROM registered)
        )
    )
),
candidates AS (
    SELECT DISTINCT a.car_plate AS read_plate, b.car_plate AS registered_plate, a.sighting_count
    FROM cuts a JOIN cuts b USING (head, tail)
    WHERE a.sighting_count IS NOT NULL AND b.sighting_count IS NULL
)
SELECT *, count(*) OVER (PARTITION BY read_plate) AS candidate_count FROM candidates
"""
