"""Offender reports that summarize stored violations by plate and by owner."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    lag,
    size,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from roadpace.functions.clock import HOUR, time_bucket_index
from roadpace.operators.components import connected_components
from roadpace.operators.ordered import (
    max_before,
    top_n_per_group,
    with_running_aggregates,
)
from roadpace.operators.registry import OWNER_COLUMNS, get_ownership_changes
from roadpace.operators.road import Road
from roadpace.operators.validation import identified
from roadpace.schemas import RECORD_ENTRY_SCHEMA, RECORD_KEY_SCHEMA
from roadpace.sources.scratch import materialize


def count_daily_violations_by_plate(violations: DataFrame) -> DataFrame:
    """Count violations per plate and date, from either nested records or flat entries."""
    if "violations" not in violations.columns:
        return violations.groupBy(*RECORD_KEY_SCHEMA.names).agg(
            F.count("*").alias("violation_count")
        )
    count = size(col("violations.speed_reading")).cast("long")
    return violations.select(*RECORD_KEY_SCHEMA.names, count.alias("violation_count"))


def join_current_owner(df: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Join each plate to its current owner, dropping unregistered plates."""
    return df.join(vehicles.select("car_plate", *OWNER_COLUMNS), "car_plate")


def compute_owner_totals(plate_counts: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Aggregate violation counts per owner and date across all of the owner's plates."""
    return (
        join_current_owner(plate_counts, vehicles)
        .groupBy("violation_date", *OWNER_COLUMNS)
        .agg(
            F.count("*").alias("plate_count"),
            F.sum("violation_count").alias("total_violations"),
            F.max("violation_count").alias("max_plate_violations"),
        )
    )


def top_violators(owner_totals: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` owners by violations per date, breaking ties by name, then address."""
    order_by = [desc("total_violations"), *map(asc_nulls_last, OWNER_COLUMNS)]
    return top_n_per_group(owner_totals, ["violation_date"], order_by, n).select(
        "violation_date", "place", *OWNER_COLUMNS, "total_violations"
    )


def find_unregistered_violators(
    records: DataFrame, registrations: DataFrame
) -> DataFrame:
    """Return violating plates that are missing from the registry, and so from owner reports."""
    speeds = col("violations.speed_reading")
    return (
        records.groupBy("car_plate")
        .agg(
            F.count("*").alias("day_count"),
            F.sum(size(speeds)).alias("violation_count"),
            F.min("violation_date").alias("first_date"),
            F.max("violation_date").alias("last_date"),
            F.max(array_max(speeds)).alias("max_speed"),
        )
        .join(registrations.select("car_plate").distinct(), "car_plate", "left_anti")
    )


def repeat_offenders(plate_counts: DataFrame, min_days: int = 3) -> DataFrame:
    """Return plates with violations on at least ``min_days`` dates.

    Includes each plate's longest streak and highest rolling seven-day count. The input has one row
    per plate and date, so window partition size is bounded by the number of dates.
    """
    day = unix_date("violation_date")
    plate_window = Window.partitionBy("car_plate").orderBy(day)
    is_consecutive = (day - lag(day).over(plate_window)).eqNullSafe(1)
    worst_week = F.max(struct("week_count", -day, "violation_date"))
    return (
        identified(plate_counts)
        .withColumn(
            "week_count",
            F.sum("violation_count").over(plate_window.rangeBetween(-6, 0)),
        )
        .withColumn("streak_start", when(~is_consecutive, day))
        .withColumn(
            "streak", (day - F.max("streak_start").over(plate_window) + 1).cast("long")
        )
        .groupBy("car_plate")
        .agg(
            F.count("*").alias("day_count"),
            F.sum("violation_count").alias("violation_count"),
            F.max("streak").alias("longest_streak"),
            worst_week["week_count"].alias("worst_week_count"),
            worst_week["violation_date"].alias("worst_week_end"),
        )
        .filter(col("day_count") >= min_days)
    )


def build_violation_notices(
    violations: DataFrame, registry_exports: DataFrame, road: Road
) -> DataFrame:
    """Enrich each violation with the speed limit, excess speed and vehicle owner at the time.

    This is an as-of join: violations and ownership changes are unioned into one timeline per
    plate, and each violation takes the latest preceding change. Unlike a range join, it scales
    linearly for a plate with many of both.
    """
    changes = get_ownership_changes(registry_exports).select(
        "car_plate",
        col("valid_from").alias("timestamp_start"),
        struct(col("valid_from").alias("registered_since"), *OWNER_COLUMNS).alias(
            "change"
        ),
    )
    timeline = violations.unionByName(changes, allowMissingColumns=True).withColumn(
        "is_violation", col("change").isNull()
    )
    with_owner = with_running_aggregates(
        timeline,
        ["car_plate"],
        ["timestamp_start", "is_violation"],
        time_bucket_index("timestamp_start", HOUR),
        owner=max_before("change"),
    ).filter("is_violation")
    return road.attach(
        with_owner, "speed_limit", on="camera_id_end", how="left"
    ).select(
        "car_plate",
        *RECORD_ENTRY_SCHEMA.names,
        "speed_limit",
        (col("speed_reading") - col("speed_limit")).alias("excess_speed"),
        *(
            col("owner")[name].alias(name)
            for name in (*OWNER_COLUMNS, "registered_since")
        ),
    )


def owner_networks(registrations: DataFrame, plate_counts: DataFrame) -> DataFrame:
    """Return each plate's network: the connected component of plates linked by shared owners.

    An owner's plates are linked to that owner's minimum plate rather than pairwise, so a fleet of
    any size adds one edge per vehicle.
    """
    ownerships = registrations.select("car_plate", *OWNER_COLUMNS).dropna().distinct()
    min_plates = ownerships.groupBy(*OWNER_COLUMNS).agg(
        F.min("car_plate").alias("neighbour")
    )
    edges = ownerships.join(min_plates, list(OWNER_COLUMNS)).withColumnRenamed(
        "car_plate", "node"
    )
    components = connected_components(edges).withColumnRenamed("node", "car_plate")

    plate_totals = plate_counts.groupBy("car_plate").agg(
        F.sum("violation_count").alias("violations")
    )
    members = materialize(
        registrations.select("car_plate")
        .dropna()
        .distinct()
        .join(plate_totals, "car_plate", "left")
        .join(components, "car_plate", "left")
        .withColumn("component", coalesce("component", "car_plate")),
        "network-members",
    )
    networks = members.groupBy("component").agg(
        F.min("car_plate").alias("network_plate"),
        F.count("*").alias("network_size"),
        zeroifnull(F.sum("violations")).alias("network_violations"),
    )
    return members.join(networks, "component").drop("component", "violations")
