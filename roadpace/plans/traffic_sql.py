"""SQL specifications of the queries in :mod:`roadpace.plans.traffic`."""

from roadpace.plans.inputs_sql import FILE_EVENTS, ROAD, bucket_end, seconds

# Defines the `journeys` CTE. Requires the `valid` CTE.
JOURNEYS = """
steps AS (
    SELECT car_plate, camera_id, event_time, max(speed_reading) AS speed,
           bool_or(speed_reading > speed_limit) AS sped,
           event_time - lag(event_time) OVER (PARTITION BY car_plate ORDER BY event_time, camera_id)
               AS pause
    FROM valid JOIN cameras USING (camera_id)
    WHERE car_plate <> 'NOREAD'
    GROUP BY car_plate, camera_id, event_time
),
journeys AS (
    SELECT car_plate, min(event_time) AS journey_start, max(event_time) AS journey_end,
           first(camera_id ORDER BY event_time, camera_id) AS entry_camera,
           last(camera_id ORDER BY event_time, camera_id) AS exit_camera,
           count(*) AS sighting_count, count(DISTINCT camera_id) AS camera_count,
           max(speed) AS max_speed, bool_or(sped) AS sped
    FROM (
        SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (
                      PARTITION BY car_plate ORDER BY event_time, camera_id
                  ) AS journey
        FROM steps
    )
    GROUP BY car_plate, journey
)"""

VEHICLE_JOURNEYS = f"""
WITH {FILE_EVENTS}, {JOURNEYS}
SELECT * EXCLUDE (sped) FROM journeys
"""

ORIGIN_DESTINATION_MATRIX = f"""
WITH {FILE_EVENTS}, {JOURNEYS}
SELECT entry_camera, exit_camera, count(*) AS journey_count,
       count(DISTINCT car_plate) AS plate_count, count(*) FILTER (sped) AS speeding_journeys,
       median({seconds("journey_start", "journey_end")}) AS median_seconds
FROM journeys
GROUP BY ALL
"""

# Defines the `legs` CTE. Requires the `sightings` and `segments` CTEs.
LEGS = f"""
moves AS (
    SELECT car_plate, camera_id AS camera_id_start, event_time AS timestamp_start,
           lead(camera_id) OVER history AS camera_id_end,
           {seconds("event_time", "lead(event_time) OVER history")} AS duration
    FROM sightings
    WINDOW history AS (PARTITION BY car_plate ORDER BY event_time, camera_id)
),
legs AS (SELECT * FROM moves NATURAL JOIN segments WHERE duration > 0 AND duration <= 1800)"""

SEGMENT_TRAVEL_TIMES = f"""
WITH {FILE_EVENTS}, {ROAD}, {LEGS}
SELECT camera_id_start, date_trunc('hour', timestamp_start) AS hour_start, camera_id_end,
       count(*) AS leg_count, quantile_cont(duration, 0.5) AS median_seconds,
       quantile_cont(duration, 0.95) AS p95_seconds,
       distance_km * 3600 / median_seconds AS typical_speed
FROM legs
GROUP BY camera_id_start, hour_start, camera_id_end, distance_km
"""

CAMERA_COMPLIANCE = f"""
WITH {FILE_EVENTS}
SELECT camera_id, event_time::DATE AS event_date, count(*) AS reading_count,
       count(*) FILTER (speed_reading > speed_limit) AS speeding_count,
       count(*) FILTER (speed_reading > speed_limit + 20) AS over_20_count,
       speeding_count / reading_count AS speeding_share,
       avg(speed_reading) AS avg_speed, quantile_cont(speed_reading, 0.85) AS p85_speed
FROM readings
GROUP BY camera_id, event_date
"""

CONGESTION_EPISODES = f"""
WITH {FILE_EVENTS},
congested AS (
    SELECT camera_id, {bucket_end("event_time")} AS bucket_end,
           count(*) AS vehicles, sum(speed_reading) AS speed_sum
    FROM readings
    GROUP BY ALL
    HAVING vehicles >= 3 AND count(*) FILTER (speed_reading < speed_limit / 2) > vehicles / 2
)
SELECT camera_id, min(bucket_end) - INTERVAL 10 MINUTE AS episode_start,
       max(bucket_end) AS episode_end, count(*) AS bucket_count,
       sum(vehicles)::BIGINT AS reading_count, sum(speed_sum) / reading_count AS avg_speed
FROM (
    SELECT *, epoch(bucket_end) - 600 * row_number() OVER (
                  PARTITION BY camera_id ORDER BY bucket_end
              ) AS run
    FROM congested
)
GROUP BY camera_id, run
"""

CONVOY_PAIRS = f"""
WITH {FILE_EVENTS}
SELECT a.car_plate AS plate_a, b.car_plate AS plate_b,
       count(DISTINCT camera_id) AS camera_count, count(*) AS encounter_count,
       min(least(a.event_time, b.event_time)) AS first_encounter,
       max(least(a.event_time, b.event_time)) AS last_encounter
FROM sightings a JOIN sightings b USING (camera_id)
WHERE a.car_plate < b.car_plate
  AND b.event_time BETWEEN a.event_time - INTERVAL 2 SECOND AND a.event_time + INTERVAL 2 SECOND
GROUP BY ALL
HAVING camera_count >= 3
"""
