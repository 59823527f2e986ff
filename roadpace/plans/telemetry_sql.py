"""SQL specifications of the queries in :mod:`roadpace.plans.telemetry`."""

from roadpace.plans.inputs_sql import finite_or_null, try_parse_timestamp, to_utc

_LOGS = f"""
deployments AS (SELECT unnest(['cloud', 'local']) AS deployment),
latency AS (
    SELECT deployment, event_id, {to_utc("event_time")} AS event_time, latency_seconds
    FROM (
        SELECT 'cloud' AS deployment, * FROM cloud_latency
        UNION ALL SELECT 'local', * FROM local_latency
    )
),
fences AS (
    SELECT deployment, count(*) AS latency_count,
           quantile_cont(latency_seconds::DOUBLE, 0.25) AS q1,
           quantile_cont(latency_seconds::DOUBLE, 0.5) AS median_latency,
           quantile_cont(latency_seconds::DOUBLE, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM latency
    WHERE latency_seconds IS NOT NULL
    GROUP BY deployment
),
fenced AS (
    SELECT *, latency_seconds BETWEEN low_fence AND high_fence AS inside
    FROM latency JOIN fences USING (deployment)
),
box_plots AS (
    SELECT deployment, latency_count, q1, median_latency, q3,
           min(latency_seconds) FILTER (inside) AS whisker_low,
           max(latency_seconds) FILTER (inside) AS whisker_high,
           count(*) FILTER (NOT inside) AS outlier_count
    FROM fenced
    GROUP BY ALL
),
progress AS (
    SELECT deployment, query_name, batch_id, {try_parse_timestamp("progress_time")} AS progress_time,
           num_input_rows,
           {finite_or_null("input_rows_per_second")} AS input_rate,
           {finite_or_null("processed_rows_per_second")} AS processed_rate
    FROM (
        SELECT 'cloud' AS deployment, * FROM cloud_metrics
        UNION ALL SELECT 'local', * FROM local_metrics
    )
),
mean_rates AS (
    SELECT deployment, avg(input_rate) AS mean_input_rate,
           avg(processed_rate) AS mean_processed_rate
    FROM progress
    GROUP BY deployment
)"""

DEPLOYMENT_COMPARISON_REPORT = f"""
WITH {_LOGS}
SELECT * REPLACE (
    coalesce(latency_count, 0) AS latency_count, coalesce(outlier_count, 0) AS outlier_count
)
FROM deployments LEFT JOIN box_plots USING (deployment) LEFT JOIN mean_rates USING (deployment)
"""

STACKED_LATENCY = f"WITH {_LOGS} SELECT * FROM latency"

LATENCY_DISTRIBUTION = f"WITH {_LOGS} SELECT * FROM box_plots"

THROUGHPUT_SUMMARY = f"WITH {_LOGS} SELECT * FROM mean_rates"

LATENCY_OUTLIERS = f"""
WITH {_LOGS}
SELECT deployment, event_id, event_time, latency_seconds,
       if(latency_seconds < low_fence, 'low', 'high') AS side,
       if(latency_seconds < low_fence, low_fence, high_fence) AS fence
FROM fenced
WHERE NOT inside
"""

PAIRED_LATENCY = f"""
WITH {_LOGS}
SELECT event_id,
       count(*) FILTER (deployment = 'cloud') AS cloud_rows,
       count(*) FILTER (deployment = 'local') AS local_rows,
       min(latency_seconds) FILTER (deployment = 'cloud') AS cloud_seconds,
       min(latency_seconds) FILTER (deployment = 'local') AS local_seconds,
       cloud_seconds - local_seconds AS difference_seconds,
       CASE sign(difference_seconds) WHEN -1 THEN 'cloud' WHEN 1 THEN 'local' WHEN 0 THEN 'tie' END
           AS faster
FROM latency
WHERE event_id IS NOT NULL
GROUP BY event_id
"""

THROUGHPUT_SERIES = f"""
WITH {_LOGS}
SELECT deployment, query_name, batch_id, progress_time,
       input_rate AS input_rows_per_second, processed_rate AS processed_rows_per_second
FROM progress
ORDER BY deployment, progress_time NULLS LAST
"""

THROUGHPUT_HISTOGRAM = f"""
WITH {_LOGS},
bins AS (
    SELECT low, high, bin_no::INT AS bin_no,
           low + (high - low) / 10 * (bin_no - 1) AS bin_low,
           if(bin_no = 10, high, low + (high - low) / 10 * bin_no) AS bin_high
    FROM (SELECT min(input_rate) AS low, max(input_rate) AS high, unnest(range(1, 11)) AS bin_no
          FROM progress)
    WHERE low IS NOT NULL
),
grid AS (SELECT unnest(['cloud', 'local']) AS deployment, * FROM bins)
SELECT grid.deployment, bin_no, bin_low, bin_high,
       count(input_rate) FILTER (
           if(low = high, bin_no = 1,
              input_rate >= bin_low AND (input_rate < bin_high OR bin_no = 10))
       ) AS batch_count
FROM grid LEFT JOIN progress USING (deployment)
GROUP BY ALL
"""

BACKLOG_EPISODES = f"""
WITH {_LOGS},
observations AS (
    SELECT deployment, query_name, progress_time, max(input_rate - processed_rate) AS shortfall,
           row_number() OVER (PARTITION BY deployment, query_name ORDER BY progress_time) AS number
    FROM progress
    WHERE progress_time IS NOT NULL
    GROUP BY deployment, query_name, progress_time
),
behind AS (
    SELECT *, number - row_number() OVER (PARTITION BY deployment, query_name ORDER BY number)
                  AS episode
    FROM observations
    WHERE shortfall > 0
)
SELECT deployment, query_name, min(progress_time) AS episode_start,
       max(progress_time) AS episode_end, count(*) AS observation_count,
       max(shortfall) AS peak_shortfall
FROM behind
GROUP BY deployment, query_name, episode
HAVING observation_count >= 3
"""

MONITOR_RUNS = f"""
WITH {_LOGS},
observations AS (
    SELECT *, coalesce(batch_id <= lag(batch_id) OVER history, true) AS restarts
    FROM (SELECT DISTINCT deployment, query_name, progress_time, batch_id FROM progress)
    WHERE progress_time IS NOT NULL
    WINDOW history AS (PARTITION BY deployment, query_name ORDER BY progress_time, batch_id)
),
numbered AS (
    SELECT *, (sum(restarts::INT) OVER history)::INT AS run_no
    FROM observations
    WINDOW history AS (PARTITION BY deployment, query_name ORDER BY progress_time, batch_id)
)
SELECT deployment, query_name, run_no, min(progress_time) AS run_start,
       max(progress_time) AS run_end, min(batch_id) AS first_batch_id,
       max(batch_id) AS last_batch_id, count(*) AS logged_batches,
       last_batch_id - first_batch_id + 1 - logged_batches AS missed_batches
FROM numbered
GROUP BY deployment, query_name, run_no
"""

BATCH_COST_FIT = f"""
WITH {_LOGS},
batches AS (
    SELECT deployment, num_input_rows AS size, num_input_rows / processed_rate AS duration
    FROM progress
    WHERE num_input_rows > 0 AND processed_rate > 0
)
SELECT deployment, count(size) AS batch_count,
       if(count(DISTINCT size) > 1, regr_intercept(duration, size), NULL) AS overhead_seconds,
       if(count(DISTINCT size) > 1, regr_slope(duration, size), NULL) AS seconds_per_row,
       if(count(DISTINCT size) > 1 AND count(DISTINCT duration) > 1, regr_r2(duration, size), NULL)
           AS r_squared
FROM deployments LEFT JOIN batches USING (deployment)
GROUP BY deployment
"""
