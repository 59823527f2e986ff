"""SQL specifications of the queries in :mod:`roadpace.plans.offenders`."""

from roadpace.plans.inputs_sql import REGISTRY, STORED_VIOLATIONS, top_violators
from roadpace.plans.registry_sql import OWNERSHIP_HISTORY

DAILY_VIOLATOR_REPORT = f"""
WITH {STORED_VIOLATIONS}, {REGISTRY}
{top_violators("stored")}
"""

PLATE_DAILY_COUNTS = """
SELECT car_plate, violation_date, len(violations) AS violation_count FROM violation_records
"""

PLATE_COUNTS_WITH_OWNER = f"""
WITH {REGISTRY}
SELECT car_plate, violation_date, len(violations) AS violation_count, owner_name, owner_addr
FROM violation_records JOIN vehicles USING (car_plate)
"""

OWNER_DAILY_TOTALS = f"""
WITH {REGISTRY}
SELECT violation_date, owner_name, owner_addr, count(*) AS plate_count,
       sum(len(violations))::BIGINT AS total_violations,
       max(len(violations)) AS max_plate_violations
FROM violation_records JOIN vehicles USING (car_plate)
GROUP BY ALL
"""

UNREGISTERED_VIOLATORS = f"""
WITH {STORED_VIOLATIONS}
SELECT car_plate, count(DISTINCT violation_date) AS day_count, count(*) AS violation_count,
       min(violation_date) AS first_date, max(violation_date) AS last_date,
       max(speed_reading) AS max_speed
FROM stored ANTI JOIN vehicle_registrations USING (car_plate)
GROUP BY car_plate
"""

REPEAT_OFFENDERS = """
WITH days AS (
    SELECT car_plate, violation_date, len(violations) AS entries,
           sum(entries) OVER (history RANGE INTERVAL 6 DAY PRECEDING) AS week_total,
           violation_date - (row_number() OVER history)::INT AS streak
    FROM violation_records
    WHERE car_plate <> 'NOREAD'
    WINDOW history AS (PARTITION BY car_plate ORDER BY violation_date)
)
SELECT car_plate, count(*) AS day_count, sum(entries)::BIGINT AS violation_count,
       max(streak_length) AS longest_streak, max(week_total)::BIGINT AS worst_week_count,
       first(violation_date ORDER BY week_total DESC, violation_date) AS worst_week_end
FROM (SELECT *, count(*) OVER (PARTITION BY car_plate, streak) AS streak_length FROM days)
GROUP BY car_plate
HAVING day_count >= 3
"""

VIOLATION_NOTICES = f"""
WITH {STORED_VIOLATIONS}, periods AS ({OWNERSHIP_HISTORY})
SELECT stored.* EXCLUDE (violation_date), speed_limit, speed_reading - speed_limit AS excess_speed,
       owner_name, owner_addr, valid_from AS registered_since
FROM stored
ASOF LEFT JOIN periods ON periods.car_plate = stored.car_plate AND timestamp_start >= valid_from
LEFT JOIN cameras ON camera_id = camera_id_end
"""

OWNER_NETWORKS = f"""
WITH RECURSIVE {REGISTRY},
holdings AS (
    SELECT DISTINCT car_plate, min(car_plate) OVER (PARTITION BY owner_name, owner_addr) AS hub
    FROM lines
    WHERE car_plate IS NOT NULL AND owner_name IS NOT NULL AND owner_addr IS NOT NULL
),
links (one, other) AS (FROM holdings UNION SELECT hub, car_plate FROM holdings),
networks (car_plate, network_plate) USING KEY (car_plate) AS (
    SELECT DISTINCT car_plate, car_plate FROM lines WHERE car_plate IS NOT NULL
    UNION ALL
    SELECT other, min(changed.network_plate)
    FROM networks changed
    JOIN links ON one = changed.car_plate
    JOIN recurring.networks known ON known.car_plate = other
    WHERE changed.network_plate < known.network_plate
    GROUP BY other
),
totals AS (SELECT car_plate, sum(len(violations)) AS entries FROM violation_records GROUP BY ALL)
SELECT car_plate, network_plate, count(*) OVER network AS network_size,
       coalesce(sum(entries) OVER network, 0)::BIGINT AS network_violations
FROM networks LEFT JOIN totals USING (car_plate)
WINDOW network AS (PARTITION BY network_plate)
"""

SPEEDING_CHAINS = f"""
WITH RECURSIVE {STORED_VIOLATIONS},
averages AS (
    SELECT car_plate, speed_reading, camera_id_start, camera_id_end,
           struct_pack(seen := timestamp_start, camera := camera_id_start) AS start_point,
           struct_pack(seen := timestamp_end, camera := camera_id_end) AS end_point
    FROM stored
    WHERE violation_type = 'AVERAGE' AND car_plate <> 'NOREAD'
),
links (car_plate, point, other) AS (
    SELECT car_plate, start_point, end_point FROM averages
    UNION SELECT car_plate, end_point, start_point FROM averages
),
reached (car_plate, start_point, point) AS (
    SELECT car_plate, start_point, start_point FROM averages
    UNION
    SELECT car_plate, start_point, other FROM reached JOIN links USING (car_plate, point)
),
chains AS (
    SELECT car_plate, start_point, min(point) AS opening, max(point) AS closing
    FROM reached
    GROUP BY ALL
)
SELECT car_plate, opening.seen AS chain_start, opening.camera AS camera_id_start,
       closing.seen AS chain_end, closing.camera AS camera_id_end, count(*) AS violation_count,
       count(DISTINCT (averages.camera_id_start, averages.camera_id_end)) AS segment_count,
       max(speed_reading) AS max_speed
FROM averages JOIN chains USING (car_plate, start_point)
GROUP BY car_plate, opening, closing
"""
