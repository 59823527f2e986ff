"""Vehicle registry operations: current owners, upserts, ownership history and export profiling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    desc,
    desc_nulls_last,
    greatest,
    lit,
    struct,
    when,
)

from roadpace.functions.cells import empty_to_null, readable_time
from roadpace.functions.clock import DAY, time_bucket_index
from roadpace.operators.ordered import (
    counter_block_id,
    first_per_group,
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from roadpace.schemas import VEHICLE

# Name and address form the composite key of an owner.
OWNER_COLUMNS = ("owner_name", "owner_addr")


def cast_registrations(raw_registrations: DataFrame) -> DataFrame:
    """Cast a raw export to typed columns. Empty values and unparseable dates become null."""
    string_cols = ("car_plate", *OWNER_COLUMNS, "vehicle_type")
    return raw_registrations.select(
        "line_no",
        *(empty_to_null(col(name)).alias(name) for name in string_cols),
        readable_time("registration_date").alias("registration_date"),
    )


def union_exports(first_export: DataFrame, *later_exports: DataFrame) -> DataFrame:
    """Union typed exports, recording each export's position in ``export_no``."""
    combined = first_export.withColumn("export_no", lit(0))
    for export_no, export in enumerate(later_exports, start=1):
        combined = combined.unionByName(export.withColumn("export_no", lit(export_no)))
    return combined


def latest_registration(registrations: DataFrame) -> DataFrame:
    """Build the vehicle table from the latest registration for each plate.

    Null dates sort last, and ties are broken by the lowest ``line_no``.
    """
    order_by = [desc_nulls_last("registration_date"), "line_no"]
    with_plate = registrations.filter(col("car_plate").isNotNull())
    return first_per_group(with_plate, ["car_plate"], order_by).select(*VEHICLE.names)


def _supersedes(new_date: Column, stored_date: Column) -> Column:
    return new_date.isNotNull() & (stored_date.isNull() | (new_date > stored_date))


def merge_vehicles(vehicles: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``vehicles`` and report the ``outcome`` for every plate.

    An update replaces the entire stored row, and only if its registration date is strictly later.
    """
    attributes = struct(*(name for name in VEHICLE.names if name != "car_plate"))
    stored, update = col("stored"), col("update")
    outcome = (
        when(stored.isNull(), "inserted")
        .when(
            _supersedes(update["registration_date"], stored["registration_date"]),
            "updated",
        )
        .otherwise("unchanged")
    )
    return (
        vehicles.select("car_plate", attributes.alias("stored"))
        .join(
            updates.select("car_plate", attributes.alias("update")), "car_plate", "full"
        )
        .withColumn("outcome", outcome)
        .withColumn(
            "kept", when(col("outcome") == "unchanged", stored).otherwise(update)
        )
        .select("car_plate", "kept.*", "outcome")
    )


def classify_update_lines(vehicles: DataFrame, updates: DataFrame) -> DataFrame:
    """Classify each update line as if the lines were applied sequentially in ``line_no`` order.

    Adds ``outcome``, ``previous_owner_name`` and ``previous_date``. No loop is needed: the state
    before a line is the highest-precedence row among the stored vehicle and all earlier lines.
    """

    def build_precedence_key(is_stored: bool, line_no: Column) -> Column:
        """Build a struct that ranks by latest date, then stored row, then earliest line."""
        return struct(
            "registration_date",
            lit(is_stored).alias("is_stored"),
            bitwise_not(line_no).alias("earliness"),
            "owner_name",
        )

    has_plate = col("car_plate").isNotNull()
    valid_updates = with_running_aggregates(
        updates.filter(has_plate),
        ["car_plate"],
        ["line_no"],
        counter_block_id("line_no"),
        earlier=max_before(build_precedence_key(False, col("line_no"))),
    )
    stored = vehicles.join(
        updates.select("car_plate").distinct(), "car_plate", "left_semi"
    ).select(
        "car_plate", build_precedence_key(True, lit(0).cast("long")).alias("stored")
    )
    previous = greatest("earlier", "stored")
    outcome = (
        when(previous.isNull(), "inserted")
        .when(
            _supersedes(col("registration_date"), previous["registration_date"]),
            "updated",
        )
        .otherwise("ignored")
    )
    classified = valid_updates.join(stored, "car_plate", "left").select(
        *updates.columns,
        outcome.alias("outcome"),
        previous["owner_name"].alias("previous_owner_name"),
        previous["registration_date"].alias("previous_date"),
    )
    rejected = updates.filter(~has_plate).withColumn("outcome", lit("rejected"))
    return classified.unionByName(rejected, allowMissingColumns=True)


def get_ownership_changes(exports: DataFrame) -> DataFrame:
    """Deduplicate by plate and ``valid_from``, keeping the earliest export's first line."""
    dated = exports.dropna(subset=["car_plate", "registration_date"])
    deduplicated = first_per_group(
        dated, ["car_plate", "registration_date"], ["export_no", "line_no"]
    )
    return deduplicated.select(*VEHICLE.names).withColumnRenamed(
        "registration_date", "valid_from"
    )


def build_ownership_history(exports: DataFrame) -> DataFrame:
    """Build each plate's SCD Type 2 history, with each registration valid until the next."""
    periods = with_running_aggregates(
        get_ownership_changes(exports),
        ["car_plate"],
        ["valid_from"],
        time_bucket_index("valid_from", DAY),
        earlier_periods=sum_before(lit(1)),
        valid_to=min_after("valid_from"),
    )
    period_no = (col("earlier_periods") + 1).cast("int").alias("period_no")
    return periods.select(
        "car_plate", period_no, *OWNER_COLUMNS, "vehicle_type", "valid_from", "valid_to"
    )


def count_lines_by_value(registrations: DataFrame, column: str) -> DataFrame:
    """Count the lines for each non-null value of ``column``, most frequent first."""
    return (
        registrations.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("registration_count"))
        .orderBy(desc("registration_count"), column)
    )


def compute_time_coverage(detections: DataFrame, registrations: DataFrame) -> DataFrame:
    """Return each camera's event time range and whether the latest registration precedes it."""
    max_registration_date = registrations.agg(F.max("registration_date")).scalar()
    return (
        detections.groupBy("camera_id")
        .agg(
            count("*").alias("row_count"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
        .withColumn("latest_registration", max_registration_date)
        .withColumn(
            "registrations_precede", col("latest_registration") < col("first_event")
        )
    )
