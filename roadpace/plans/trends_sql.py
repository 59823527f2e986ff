"""SQL specifications of the queries in :mod:`roadpace.plans.trends`."""

from roadpace.plans.inputs_sql import STORED_VIOLATIONS, bucket_end

_SERIES = f"""{STORED_VIOLATIONS},
points AS (
    SELECT {bucket_end("timestamp_start")} AS bucket_end,
           car_plate, camera_id_end AS camera_id, timestamp_start, speed_reading
    FROM stored
    WHERE violation_type = 'INSTANTANEOUS'
),
buckets AS (
    SELECT unnest(generate_series(min(bucket_end), max(bucket_end), INTERVAL 10 MINUTE))
               AS bucket_end
    FROM points
),
series AS (
    SELECT bucket_end, count(speed_reading) AS violation_count,
           coalesce(avg(speed_reading), 0) AS avg_speed,
           coalesce(min(speed_reading), 0) AS min_speed,
           coalesce(max(speed_reading), 0) AS max_speed
    FROM buckets LEFT JOIN points USING (bucket_end)
    GROUP BY bucket_end
)"""

_PERCENTILES = """count(*) AS reading_count,
       quantile_cont(speed_reading, 0.25) AS p25, quantile_cont(speed_reading, 0.5) AS p50,
       quantile_cont(speed_reading, 0.75) AS p75, quantile_cont(speed_reading, 0.9) AS p90,
       quantile_cont(speed_reading, 0.95) AS p95"""

VIOLATION_TREND_REPORT = f"""
WITH {_SERIES},
linked AS (
    SELECT *, lag(avg_speed, 1, 0) OVER (ORDER BY bucket_end) AS last_speed,
           lag(violation_count, 1, 0) OVER (ORDER BY bucket_end) AS last_count
    FROM series
)
SELECT * EXCLUDE (last_speed, last_count),
       last_speed <> 0 AND 100 * abs(avg_speed - last_speed) > 15 * abs(last_speed) AS speed_spike,
       last_count <> 0 AND 100 * abs(violation_count - last_count) > 20 * last_count AS count_spike,
       CASE WHEN violation_count >= 10 THEN 'red'
            WHEN violation_count >= 7 THEN 'orange'
            ELSE 'green' END AS severity
FROM linked
"""

INTERVAL_SPEED_STATS = f"""
WITH {_SERIES}
SELECT * FROM series WHERE violation_count > 0
"""

TRAILING_FRAME = f"""
WITH {_SERIES}
SELECT * FROM series
QUALIFY row_number() OVER (ORDER BY bucket_end DESC) <= 11 AND count(*) OVER () >= 11
"""

LATEST_FRAME_POINTS = f"""
WITH {_SERIES}
SELECT * FROM points
WHERE timestamp_start > (SELECT max(bucket_end) FROM points) - INTERVAL 110 MINUTE
"""

TREND_FRAME_EXTREMES = f"""
WITH {_SERIES}
SELECT frame.bucket_end AS frame_end, min(member.bucket_end) AS frame_start,
       max(avg_speed) AS max_avg_speed,
       first(member.bucket_end ORDER BY avg_speed DESC, member.bucket_end) AS max_at,
       min(avg_speed) AS min_avg_speed,
       first(member.bucket_end ORDER BY avg_speed, member.bucket_end) AS min_at
FROM buckets frame
JOIN series member
    ON member.bucket_end BETWEEN frame.bucket_end - INTERVAL 100 MINUTE AND frame.bucket_end
GROUP BY frame.bucket_end
HAVING count(*) = 11
"""

SPEED_PERCENTILES = f"""
WITH {_SERIES}
SELECT {_PERCENTILES} FROM points HAVING count(*) > 0
"""

RUNNING_SPEED_PERCENTILES = f"""
WITH {_SERIES}
SELECT buckets.bucket_end, {_PERCENTILES}
FROM buckets JOIN points ON timestamp_start <= buckets.bucket_end
GROUP BY buckets.bucket_end
"""
