"""SQL specifications of the queries in :mod:`roadpace.plans.summaries`."""

from roadpace.plans.inputs_sql import (
    REGISTRY,
    ROAD,
    STORED_VIOLATIONS,
    camera_letter,
    distance_km,
)

_AGGREGATES_BY_TYPE = """count(*) FILTER (violation_type = 'INSTANTANEOUS') AS instant_count,
       coalesce(avg(speed_reading) FILTER (violation_type = 'INSTANTANEOUS'), 0)
           AS instant_avg_speed,
       count(*) FILTER (violation_type = 'AVERAGE') AS average_count,
       coalesce(avg(speed_reading) FILTER (violation_type = 'AVERAGE'), 0) AS average_avg_speed"""

AVAILABLE_DATES = """
SELECT DISTINCT violation_date FROM violation_records ORDER BY violation_date
"""

DAILY_TYPE_STATS = f"""
WITH {STORED_VIOLATIONS}
SELECT violation_date, violation_type, count(*) AS violation_count, avg(speed_reading) AS avg_speed
FROM stored
GROUP BY ALL
"""

DAILY_SUMMARY = f"""
WITH {STORED_VIOLATIONS}
SELECT violation_date, count(*) AS total_violations, {_AGGREGATES_BY_TYPE}
FROM stored
GROUP BY violation_date
ORDER BY violation_date
"""

CAMERA_TYPE_STATS = f"""
WITH {STORED_VIOLATIONS}
SELECT camera_id_end, violation_type, count(*) AS violation_count, avg(speed_reading) AS avg_speed,
       min(timestamp_start) AS first_start, max(timestamp_start) AS last_start
FROM stored
GROUP BY ALL
"""

VIOLATION_MAP_REPORT = f"""
WITH {STORED_VIOLATIONS}
SELECT camera_id, 'Camera ' || {camera_letter("camera_id")} AS camera_name, latitude, longitude,
       {_AGGREGATES_BY_TYPE},
       nullif(instant_count, 0) AS heat_weight
FROM cameras LEFT JOIN stored ON camera_id_end = camera_id
GROUP BY camera_id, latitude, longitude
"""

HEAT_POINTS = f"""
WITH {STORED_VIOLATIONS}
SELECT camera_id, latitude, longitude, count(*) AS heat_weight
FROM cameras JOIN stored ON camera_id_end = camera_id AND violation_type = 'INSTANTANEOUS'
GROUP BY ALL
"""

ROUTE_SUMMARY = f"""
WITH {STORED_VIOLATIONS}, {ROAD}
SELECT a.camera_id AS camera_id_start, b.camera_id AS camera_id_end,
       a.latitude AS start_latitude, a.longitude AS start_longitude,
       b.latitude AS end_latitude, b.longitude AS end_longitude,
       count(speed_reading) AS violation_count, coalesce(avg(speed_reading), 0) AS avg_speed,
       CASE WHEN avg_speed > 130 THEN 'red' WHEN avg_speed > 120 THEN 'orange'
            WHEN avg_speed > 110 THEN 'yellow' ELSE 'green' END AS severity
FROM placed a
JOIN placed b ON b.place = a.place + 1
LEFT JOIN stored ON stored.camera_id_end = b.camera_id AND violation_type = 'AVERAGE'
GROUP BY 1, 2, 3, 4, 5, 6
"""

NETWORK_SUMMARY = f"""
WITH {STORED_VIOLATIONS},
camera_means AS (
    SELECT camera_id_end, violation_type, avg(speed_reading) AS speed_reading
    FROM stored
    GROUP BY ALL
),
means_of_means AS (SELECT {_AGGREGATES_BY_TYPE} FROM camera_means),
totals AS (
    SELECT count(*) AS total_violations, {_AGGREGATES_BY_TYPE},
           coalesce(avg(speed_reading), 0) AS weighted_avg_speed,
           min(timestamp_start) AS tracking_start, max(timestamp_start) AS tracking_end
    FROM stored
)
SELECT total_violations, totals.instant_count, totals.average_count,
       m.instant_avg_speed, m.average_avg_speed,
       (m.instant_avg_speed + m.average_avg_speed) / 2 AS overall_avg_speed,
       weighted_avg_speed, tracking_start, tracking_end
FROM totals POSITIONAL JOIN means_of_means m
"""

TRACKING_WINDOW = f"""
WITH {STORED_VIOLATIONS}
SELECT min(timestamp_start) AS tracking_start, max(timestamp_start) AS tracking_end FROM stored
"""

VIOLATION_CUBE = f"""
WITH {STORED_VIOLATIONS}, {REGISTRY},
typed AS (
    SELECT stored.*, camera_id_end AS camera_id,
           if(vehicles.car_plate IS NULL, 'unregistered', coalesce(vehicle_type, 'unknown'))
               AS vehicle_type
    FROM stored LEFT JOIN vehicles ON vehicles.car_plate = stored.car_plate
)
SELECT violation_date, camera_id, vehicle_type, count(*) AS violation_count,
       count(DISTINCT car_plate) AS plate_count,
       avg(speed_reading) AS avg_speed, max(speed_reading) AS max_speed
FROM typed
GROUP BY CUBE (violation_date, camera_id, vehicle_type)
HAVING violation_count > 0
"""

VIOLATION_HOTSPOTS = f"""
WITH {STORED_VIOLATIONS},
nearby AS (
    SELECT centre.camera_id, other.camera_id AS other_id, unnest(range(24))::INT AS hour_of_day
    FROM cameras centre JOIN cameras other ON {distance_km("centre", "other")} <= 5
)
SELECT camera_id, hour_of_day, count(DISTINCT other_id) AS nearby_cameras,
       count(car_plate) AS violation_count, count(DISTINCT car_plate) AS plate_count,
       row_number() OVER (PARTITION BY hour_of_day ORDER BY count(car_plate) DESC, camera_id)::INT
           AS place
FROM nearby
LEFT JOIN stored ON camera_id_end = other_id AND hour(timestamp_start) = hour_of_day
                AND violation_type = 'INSTANTANEOUS'
GROUP BY camera_id, hour_of_day
"""
