"""Tests that compare models with simple baselines on holdout data and check for data leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit, pmod, when, xxhash64

from roadpace.models import faults, next_segment, offender_risk, profiles, volume
from roadpace.operators.offenders import count_daily_violations_by_plate
from roadpace.operators.plates import recover_unread_plates
from roadpace.operators.validation import identified
from roadpace.plans import cameras, models
from roadpace.plans.inputs import Inputs
from roadpace.plans.inputs_sql import DETECTION, FILE_EVENTS, ROAD
from roadpace.plans.traffic_sql import LEGS
from roadpace.schemas import DOUBLE, LONG, RECORD_KEY_SCHEMA, STRING, struct
from tests.builders import frame, require_test_data_dir
from tests.comparison import assert_matches_sql, assert_same_rows, connect

EXAMPLES_SQL = f"""
WITH {FILE_EVENTS}, {ROAD}, {DETECTION}
SELECT car_plate, camera_id, event_time,
       (car_plate, camera_id, event_time)
           IN (SELECT (car_plate, camera_id_start, timestamp_start) FROM speeding_pairs)
           AS violated,
       coalesce(max(speed_reading / start_limit), 0) AS pace,
       event_time::DATE >= (max(event_time) OVER ())::DATE - 1 AS held_out
FROM valid JOIN segments ON camera_id = camera_id_start
WHERE car_plate <> 'NOREAD'
GROUP BY car_plate, camera_id, event_time
"""
SPLIT_LEGS_SQL = f"""
WITH {FILE_EVENTS}, {ROAD}, {LEGS}
SELECT car_plate, camera_id_start, timestamp_start, duration AS actual_seconds,
       timestamp_start::DATE >= (max(timestamp_start) OVER ())::DATE - 1 AS held_out
FROM legs
"""
TRAFFIC_SQL = f"""
WITH {FILE_EVENTS}
SELECT camera_id, event_time::DATE AS day, hour(event_time) AS hour,
       count(DISTINCT (car_plate, event_time)) AS traffic
FROM valid
GROUP BY ALL
"""
OFFENDERS_SQL = """
SELECT car_plate, count(*) FILTER (past) AS history_days,
       (sum(len(violations)) FILTER (past))::BIGINT AS history_violations,
       bool_or(NOT past) AS reoffended
FROM (SELECT *, violation_date < max(violation_date) OVER () - 1 AS past FROM violation_records)
WHERE car_plate <> 'NOREAD'
GROUP BY car_plate
HAVING history_days > 0
"""
DRIVER_FEATURES_SQL = f"""
WITH {FILE_EVENTS}
SELECT car_plate, avg(speed_reading / speed_limit) AS pace,
       avg((speed_reading > speed_limit)::INT) AS speeding_share,
       avg((hour(event_time) NOT BETWEEN 5 AND 21)::INT) AS night_share
FROM readings
WHERE car_plate <> 'NOREAD'
GROUP BY car_plate
HAVING count(*) >= 5
"""


@pytest.fixture(scope="module")
def large_dir():
    return require_test_data_dir("sf0.1")


@pytest.fixture(params=["sample_dir", "large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def realistic(data_dir, awkward_dir):
    """Return whether the dataset has a learnable signal. The edge-case tables are only noise."""
    return data_dir != awkward_dir


def table(sql, data_dir):
    with connect(data_dir) as connection:
        return connection.sql(sql).df()


def area_under_roc(scores, labels):
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    rank_sum = scores.rank()[labels].sum()
    return (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )


def test_section_speeding(spark, data_dir, realistic):
    result_df = models.section_speeding_model(spark, data_dir)
    holdout_sql = (
        f"SELECT * EXCLUDE (pace, held_out) FROM ({EXAMPLES_SQL}) WHERE held_out"
    )
    assert_matches_sql(result_df.drop("risk"), holdout_sql, data_dir)
    scored_pdf = result_df.toPandas()
    examples_pdf = table(EXAMPLES_SQL, data_dir)
    assert scored_pdf.risk.between(0, 1).all()
    if realistic:
        test_pdf = examples_pdf[examples_pdf.held_out]
        train_pdf = examples_pdf[~examples_pdf.held_out]
        baseline_auc = area_under_roc(test_pdf.pace, test_pdf.violated)
        assert (
            area_under_roc(scored_pdf.risk, scored_pdf.violated) >= baseline_auc - 0.02
        )
        baseline_brier_score = (
            (train_pdf.violated.mean() - test_pdf.violated) ** 2
        ).mean()
        assert (
            (scored_pdf.risk - scored_pdf.violated) ** 2
        ).mean() <= 0.9 * baseline_brier_score


def test_travel_times(spark, data_dir, realistic):
    result_df = models.travel_time_model(spark, data_dir)
    holdout_sql = f"SELECT * EXCLUDE (held_out) FROM ({SPLIT_LEGS_SQL}) WHERE held_out"
    assert_matches_sql(result_df.drop("predicted_seconds"), holdout_sql, data_dir)
    scored_pdf = result_df.toPandas()
    legs_pdf = table(SPLIT_LEGS_SQL, data_dir)
    assert scored_pdf.predicted_seconds.between(0, np.inf, inclusive="neither").all()
    if realistic:
        train_pdf = legs_pdf[~legs_pdf.held_out]
        medians = train_pdf.groupby("camera_id_start").actual_seconds.median()
        baseline = scored_pdf.camera_id_start.map(medians).fillna(
            train_pdf.actual_seconds.median()
        )
        model_mae = (
            (scored_pdf.predicted_seconds - scored_pdf.actual_seconds).abs().mean()
        )
        assert model_mae <= 0.85 * (baseline - scored_pdf.actual_seconds).abs().mean()


def test_volume_forecast(spark, data_dir, realistic):
    scored_pdf = models.traffic_volume_forecast(spark, data_dir).toPandas()
    scored_pdf = scored_pdf.set_index(["camera_id", scored_pdf.hour_start.dt.hour])
    assert len(scored_pdf) == 24 * len(table("FROM cameras", data_dir))
    assert scored_pdf.forecast_count.between(0, np.inf, inclusive="left").all()

    def sum_hourly_traffic(pdf):
        return (
            pdf.groupby(["camera_id", "hour"])
            .traffic.sum()
            .reindex(scored_pdf.index, fill_value=0)
        )

    traffic_pdf = table(TRAFFIC_SQL, data_dir)
    last_day = traffic_pdf.day.max()
    assert (scored_pdf.hour_start.dt.normalize() == last_day).all()
    assert (
        scored_pdf.actual_count
        == sum_hourly_traffic(traffic_pdf[traffic_pdf.day == last_day])
    ).all()
    if realistic:
        baseline = (
            sum_hourly_traffic(traffic_pdf[traffic_pdf.day < last_day])
            / (last_day - traffic_pdf.day.min()).days
        )
        model_sse = ((scored_pdf.forecast_count - scored_pdf.actual_count) ** 2).sum()
        assert model_sse <= 1.05 * ((baseline - scored_pdf.actual_count) ** 2).sum()


def test_reoffence_risk(spark, data_dir, realistic):
    result_df = models.reoffence_risk_model(spark, data_dir)
    assert_matches_sql(result_df.drop("risk"), OFFENDERS_SQL, data_dir)
    scored_pdf = result_df.toPandas()
    assert scored_pdf.risk.between(0, 1).all()
    if realistic:
        baseline_auc = area_under_roc(scored_pdf.history_days, scored_pdf.reoffended)
        assert (
            area_under_roc(scored_pdf.risk, scored_pdf.reoffended)
            >= baseline_auc - 0.01
        )


def test_predictions_do_not_use_future_data(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    valid_df = inputs.valid_detections()
    road = inputs.road
    cutoff = "TIMESTAMP '2024-01-19 12:00:00Z'"
    before_cutoff_df = valid_df.where(f"event_time < {cutoff}")

    def predict_risks(df):
        scored_df = next_segment.predict_section_speeding(df, road)
        return scored_df.where(f"event_time < {cutoff}").drop("violated")

    def predict_durations(df):
        scored_df = next_segment.predict_travel_times(df, road)
        return scored_df.where(f"timestamp_start < {cutoff} - INTERVAL 30 MINUTES")

    def forecast_volume(df):
        return volume.forecast_last_day(df, road).drop("actual_count")

    for predict in (predict_risks, predict_durations, forecast_volume):
        assert_same_rows(predict(before_cutoff_df), predict(valid_df), tolerance=1e-6)


def test_reoffence_risk_has_no_label_leakage(spark, sample_dir):
    counts_df = count_daily_violations_by_plate(Inputs(spark, sample_dir).records())
    history_filter = (col("violation_date") < date(2024, 1, 8)) | (
        col("car_plate") == "NOREAD"
    )
    assert_same_rows(
        offender_risk.predict_reoffence(counts_df.where(history_filter)).drop(
            "reoffended"
        ),
        offender_risk.predict_reoffence(counts_df).drop("reoffended"),
        tolerance=1e-6,
    )


def test_reoffence_risk_ranks_by_frequency_with_insufficient_history(spark):
    violation_days = [("TWICE", 1), ("TWICE", 2), ("ONCE", 2), ("NEW", 4)]
    counts = [(plate, date(2024, 1, day), 1) for plate, day in violation_days]
    schema = struct(RECORD_KEY_SCHEMA, violation_count=LONG)
    scored_df = offender_risk.predict_reoffence(frame(spark, schema, counts))
    risk_by_plate = {row.car_plate: row.risk for row in scored_df.collect()}
    assert risk_by_plate.keys() == {"ONCE", "TWICE"}
    assert risk_by_plate["ONCE"] < risk_by_plate["TWICE"]


def within_cluster_sse(points_pdf, labels):
    return (
        ((points_pdf - points_pdf.groupby(labels).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )


def best_clustering_sse(points_pdf, restarts=60):
    rng = np.random.default_rng(0)
    coordinates = points_pdf.to_numpy()
    sse_values = []
    for _ in range(restarts):
        centroids = rng.choice(coordinates, 4, replace=False)
        for _ in range(30):
            labels = (
                ((coordinates[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            )
            centroids = np.array(
                [coordinates[labels == label].mean(axis=0) for label in set(labels)]
            )
        sse_values.append(within_cluster_sse(points_pdf, labels))
    return min(sse_values)


def test_driving_profiles(spark, data_dir):
    result_df = models.driving_profile_clusters(spark, data_dir)
    assert_matches_sql(result_df.drop("cluster_id"), DRIVER_FEATURES_SQL, data_dir)
    clustered_pdf = result_df.toPandas()
    features_pdf = clustered_pdf[list(profiles.PROFILE_FEATURES)]
    scaled_pdf = (features_pdf - features_pdf.mean()) / features_pdf.std(ddof=0)
    assert set(clustered_pdf.cluster_id) == {0, 1, 2, 3}
    assert within_cluster_sse(
        scaled_pdf, clustered_pdf.cluster_id
    ) <= 1.4 * best_clustering_sse(scaled_pdf)


@pytest.mark.parametrize(
    "paces", [[1.0], [1.0, 2.0], [1.0] * 500 + [2.0, 2.001, 900.0]]
)
def test_distinct_points_get_separate_clusters_when_k_is_large_enough(spark, paces):
    schema = struct(
        car_plate=STRING, **dict.fromkeys(profiles.PROFILE_FEATURES, DOUBLE)
    )
    feature_rows = [(f"P{index}", pace, 0.1, 0.0) for index, pace in enumerate(paces)]
    clustered_pdf = profiles.cluster_profiles(
        frame(spark, schema, feature_rows)
    ).toPandas()
    assert clustered_pdf.cluster_id.nunique() == len(set(paces))
    assert (clustered_pdf.groupby("pace").cluster_id.nunique() == 1).all()


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_calibration_matches_closed_form_ridge_solution(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    free_flow_filter = "car_plate <> 'NOREAD' AND speed_reading >= speed_limit / 2"
    readings_pdf = table(
        f"WITH {FILE_EVENTS} FROM readings WHERE {free_flow_filter}", data_dir
    )
    camera_dummies = pd.get_dummies(readings_pdf.camera_id)
    plate_dummies = pd.get_dummies(readings_pdf.car_plate)
    design_matrix = np.hstack([camera_dummies, plate_dummies]).astype(float)
    penalty = np.diag([0] * camera_dummies.shape[1] + [5] * plate_dummies.shape[1])
    coefficients = np.linalg.solve(
        design_matrix.T @ design_matrix + penalty,
        design_matrix.T @ readings_pdf.speed_reading,
    )
    expected = [
        (
            camera_id,
            len(group_pdf),
            coefficient,
            coefficient / group_pdf.speed_limit.max(),
        )
        for (camera_id, group_pdf), coefficient in zip(
            readings_pdf.groupby("camera_id"), coefficients
        )
    ]
    assert_same_rows(models.camera_calibration(spark, data_dir), expected)


def test_recovers_most_masked_plates(spark, large_dir):
    inputs = Inputs(spark, large_dir)
    identified_df = identified(inputs.valid_detections())
    should_mask = pmod(xxhash64("camera_id", "event_time"), lit(20)) == 0
    masked_df = identified_df.withColumn(
        "car_plate", when(should_mask, "NOREAD").otherwise(col("car_plate"))
    )
    ground_truth_df = (
        identified_df.where(should_mask)
        .select("camera_id", "event_time", "car_plate")
        .distinct()
    )
    proposals_df = recover_unread_plates(masked_df, inputs.road)
    scored_pdf = proposals_df.join(
        ground_truth_df, ["camera_id", "event_time"]
    ).toPandas()
    is_correct = scored_pdf.proposed_plate == scored_pdf.car_plate
    assert is_correct.mean() > 0.7
    assert is_correct[scored_pdf.confidence > 0.8].mean() > 0.95


def test_plate_recovery_returns_one_row_per_unread_sighting(spark, awkward_dir):
    proposals_df = cameras.recover_unread_plates(spark, awkward_dir)
    unread_sql = (
        "SELECT DISTINCT camera_id, event_time FROM valid WHERE car_plate = 'NOREAD'"
    )
    sql = f"WITH {FILE_EVENTS} {unread_sql}"
    assert_matches_sql(proposals_df.select("camera_id", "event_time"), sql, awkward_dir)
    scored_pdf = proposals_df.toPandas()
    assert (scored_pdf.proposed_plate.isna() == (scored_pdf.candidate_count == 0)).all()
    assert scored_pdf.confidence.dropna().between(0, 1).all()


def test_detects_injected_camera_faults_with_few_false_positives(spark, large_dir):
    def is_fault_hour(day):
        hour_filter = (
            f"date_trunc('hour', event_time) = TIMESTAMP '2024-01-{day} 12:00:00Z'"
        )
        return expr(f"camera_id = 23 AND {hour_filter}")

    inputs = Inputs(spark, large_dir)
    faulty_df = (
        inputs.detections()
        .where(~is_fault_hour(15))
        .withColumn(
            "speed_reading",
            when(is_fault_hour(16), 1.2).otherwise(1) * col("speed_reading"),
        )
        .withColumn(
            "car_plate", when(is_fault_hour(17), "NOREAD").otherwise(col("car_plate"))
        )
    )
    scored_pdf = faults.score_camera_hours(faulty_df, inputs.road).toPandas()
    fault_by_hour = (
        scored_pdf[scored_pdf.camera_id == 23].set_index("hour_start").suspected_fault
    )
    detected_faults = [
        fault_by_hour[pd.Timestamp(2024, 1, day, 12)] for day in (15, 16, 17)
    ]
    assert detected_faults == ["low_volume", "reads_high", "bad_reads"]
    assert scored_pdf.suspected_fault.notna().mean() < 0.05


def test_fault_scores_are_finite_with_one_row_per_camera_hour(spark, awkward_dir):
    scored_pdf = models.camera_fault_scores(spark, awkward_dir).toPandas()
    assert not scored_pdf.duplicated(["camera_id", "hour_start"]).any()
    assert np.isfinite(scored_pdf.filter(like="_score")).all(axis=None)
