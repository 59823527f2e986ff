"""Predict the short-term reoffence risk of known offenders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    log,
    unix_date,
    when,
    zeroifnull,
)

from roadpace.models.fitting import fit_logistic_regression
from roadpace.operators.validation import identified


def predict_reoffence(plate_counts: DataFrame, horizon_days: int = 2) -> DataFrame:
    """Predict each past offender's ``risk`` of a violation in the last ``horizon_days`` days.

    Those days are held out and only used for the ``reoffended`` label. Training uses a cutoff one
    horizon earlier, so its features and labels all precede the holdout period.
    """
    day = unix_date("violation_date")
    first_day, last_day = plate_counts.agg(
        zeroifnull(F.min(day)), zeroifnull(F.max(day))
    ).first()

    def build_examples(cutoff_day: int) -> DataFrame:
        in_history = day <= cutoff_day
        days_observed = max(cutoff_day - first_day + 1, 1)
        return (
            identified(plate_counts)
            .filter(day <= cutoff_day + horizon_days)
            .groupBy("car_plate")
            .agg(
                count_if(in_history).alias("history_days"),
                F.sum(when(in_history, col("violation_count"))).alias(
                    "history_violations"
                ),
                bool_or(~in_history).alias("reoffended"),
            )
            .filter(col("history_days") > 0)
            .withColumn("frequency", log(col("history_days") / days_observed))
            .withColumn(
                "intensity", log(col("history_violations") / col("history_days"))
            )
        )

    history_end = last_day - horizon_days
    weighted_examples = (
        build_examples(history_end - horizon_days)
        .groupBy("frequency", F.round("intensity", 1).alias("intensity"), "reoffended")
        .count()
        .unionByName(_build_prior_examples(plate_counts.sparkSession))
    )
    features = [col("frequency"), col("intensity")]
    risk = fit_logistic_regression(
        weighted_examples, features, col("reoffended"), col("count")
    )
    return (
        build_examples(history_end)
        .withColumn("risk", risk)
        .drop("frequency", "intensity")
    )


def _build_prior_examples(spark: SparkSession) -> DataFrame:
    """Build 80 pseudo-observations whose reoffence rate equals their past offence rate.

    This prior is independent of intensity and only dominates the fit when the history is too short
    or too small to train on.
    """
    return spark.sql("""
        SELECT ln(share) AS frequency, explode(array(0D, 3D)) AS intensity, reoffended, count
        FROM VALUES (0.25, true, 5), (0.25, false, 15), (0.75, true, 15), (0.75, false, 5)
            AS prior (share, reoffended, count)
        """)
