"""Daily records: one row per plate and date, with an array of its distinct violations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    format_string,
    lit,
    raise_error,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from roadpace.functions.clock import HOUR, time_bucket_index
from roadpace.operators.ordered import top_n_per_group
from roadpace.schemas import (
    AVERAGE,
    INSTANTANEOUS,
    RECORD_ENTRY_SCHEMA,
    RECORD_KEY_SCHEMA,
    VIOLATION_SCHEMA,
)

# Spark rows are limited to 2 GB, and an entry takes up to 80 bytes.
MAX_RECORD_ENTRIES = 25_000_000

# Entries sort by these columns first, so sorted runs can simply be concatenated.
_RUN_KEY = ("violation_type", "camera_id_start", "camera_id_end", "hour")


def flatten_records(records: DataFrame) -> DataFrame:
    """Explode records into one row per violation, keeping the plate and date."""
    # Selecting from an exploded struct lets Spark prune unused nested fields.
    return records.select(
        *RECORD_KEY_SCHEMA.names, explode("violations").alias("entry")
    ).select(*RECORD_KEY_SCHEMA.names, "entry.*")


def to_entries(df: DataFrame) -> DataFrame:
    """Return one row per violation, flattening the input if it is nested."""
    return flatten_records(df) if "violations" in df.columns else df


def build_sorted_runs(violations: DataFrame) -> DataFrame:
    """Collect sorted, distinct ``entries`` per record, violation type, camera pair and hour.

    This mitigates skew by spreading a very large record, such as the one for unread plates,
    across many tasks.
    """
    entries = sort_array(collect_set(struct(*RECORD_ENTRY_SCHEMA.names)))
    return (
        violations.withColumn("hour", time_bucket_index("timestamp_start", HOUR))
        .groupBy(*RECORD_KEY_SCHEMA.names, *_RUN_KEY)
        .agg(entries.alias("entries"))
    )


def build_daily_records(violations: DataFrame) -> DataFrame:
    """Build one row per plate and date with sorted, distinct violations and counts by type.

    A record that exceeds the row size limit fails the job. It is never truncated or split.
    """
    entry_count = size("entries")
    violation_type = col("violation_type")
    runs = sort_array(collect_list(struct(*_RUN_KEY, "entries")))
    error_message = format_string(
        "the record of %s does not fit a row; read its entries", "car_plate"
    )
    all_entries = when(
        F.sum(entry_count) <= MAX_RECORD_ENTRIES, flatten(runs["entries"])
    )
    return (
        build_sorted_runs(violations)
        .groupBy(*RECORD_KEY_SCHEMA.names)
        .agg(
            all_entries.otherwise(raise_error(error_message)).alias("violations"),
            F.sum(
                when(violation_type == INSTANTANEOUS, entry_count).otherwise(0)
            ).alias("instant_count"),
            F.sum(when(violation_type == AVERAGE, entry_count).otherwise(0)).alias(
                "average_count"
            ),
        )
    )


def merge_daily_records(records: DataFrame, violations: DataFrame) -> DataFrame:
    """Merge violations into the records as a set union, so the result is order-independent."""
    merged = build_daily_records(flatten_records(records).unionByName(violations))
    record_size = size("violations").cast("long").alias("record_size")
    return merged.select(*RECORD_KEY_SCHEMA.names, "violations", record_size)


def sample_for_audit(
    violations: DataFrame, per_group: int = 5, seed: int = 0
) -> DataFrame:
    """Sample uniformly within each date, end camera and violation type, and add the group size.

    Sampling uses a hash of the violation, so it does not depend on row order or task retries.
    """
    group_cols = ["violation_date", "camera_id_end", "violation_type"]
    hashed = violations.withColumn("draw", xxhash64(lit(seed), *VIOLATION_SCHEMA.names))
    group_sizes = violations.groupBy(*group_cols).agg(count("*").alias("group_size"))
    return (
        top_n_per_group(
            hashed, group_cols, ["draw", *VIOLATION_SCHEMA.names], per_group
        )
        .join(group_sizes, group_cols)
        .select(*VIOLATION_SCHEMA.names, "group_size")
    )
