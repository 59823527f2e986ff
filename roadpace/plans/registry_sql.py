"""SQL specifications of the queries in :mod:`roadpace.plans.registry`."""

from roadpace.plans.inputs_sql import FILE_EVENTS, REGISTRY

LATEST_REGISTRATION = f"""
WITH {REGISTRY}
SELECT * FROM vehicles
"""

MERGE_REGISTRATION_UPDATES = f"""
WITH {REGISTRY}
SELECT car_plate, owner_name, owner_addr, vehicle_type, registration_date,
       CASE WHEN export_no = 0 THEN 'unchanged'
            WHEN count(*) OVER (PARTITION BY car_plate) = 1 THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM latest
QUALIFY 1 = row_number() OVER (
    PARTITION BY car_plate ORDER BY registration_date DESC NULLS LAST, export_no
)
"""

OWNERSHIP_HISTORY = f"""
WITH {REGISTRY},
changes AS (
    SELECT * FROM lines
    WHERE car_plate IS NOT NULL AND registration_date IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY car_plate, registration_date ORDER BY export_no, line_no
    )
)
SELECT car_plate, (row_number() OVER history)::INT AS period_no,
       owner_name, owner_addr, vehicle_type,
       registration_date AS valid_from, lead(registration_date) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY car_plate ORDER BY registration_date)
"""

VEHICLES_PER_OWNER = """
SELECT owner_name, count(*) AS registration_count
FROM vehicle_registrations
WHERE owner_name <> ''
GROUP BY owner_name
ORDER BY registration_count DESC
"""

PLATE_MULTIPLICITY = """
SELECT car_plate, count(*) AS registration_count
FROM vehicle_registrations
WHERE car_plate <> ''
GROUP BY car_plate
ORDER BY registration_count DESC
"""

TIME_COVERAGE = f"""
WITH {FILE_EVENTS}, {REGISTRY},
covered AS (
    SELECT camera_id, count(*) AS row_count,
           min(event_time) AS first_event, max(event_time) AS last_event,
           (SELECT max(registration_date) FROM lines WHERE export_no = 0) AS latest_registration
    FROM detections
    GROUP BY camera_id
)
SELECT *, latest_registration < first_event AS registrations_precede FROM covered
"""
