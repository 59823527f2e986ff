"""Dashboard report jobs. Each job writes its tables under one directory and returns them.

The ``violations`` input may be nested plate-day records or the violation store's flat entries.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roadpace.operators import offenders, summaries, telemetry, trends
from roadpace.operators.records import to_entries
from roadpace.operators.road import Road
from roadpace.settings import RouteSpeedThresholds, TrendSettings
from roadpace.sources.location import Place
from roadpace.sources.tables import cached, write_tables

Report = dict[str, DataFrame]


def _write(output: Place, **tables: DataFrame) -> Report:
    return write_tables(tables, output)


def trend_report(
    violations: DataFrame, output: Place, settings: TrendSettings = TrendSettings()
) -> Report:
    """Write the trend tables: ``series`` with severity, ``percentiles`` and ``frame_extremes``.

    All three are derived from per-bucket speed counts, so the store is read only once.
    """
    counts = trends.speed_counts(
        trends.get_violation_points(to_entries(violations)), settings.interval
    )
    stats = trends.compute_speed_stats_from_counts(counts)
    with cached(trends.fill_empty_intervals(stats, settings.interval)) as series:
        return _write(
            output,
            series=trends.classify_severity(series, settings),
            frame_extremes=trends.frame_extremes(series, settings),
            percentiles=trends.compute_running_speed_percentiles(
                counts, settings.interval
            ),
        )


def daily_report(
    violations: DataFrame,
    vehicles: DataFrame,
    output: Place,
    day: date | None = None,
    top_n: int = 10,
) -> Report:
    """Write ``top_violators`` and ``summary`` for ``day``, or for all dates if it is None."""
    if day is not None:
        violations = violations.filter(col("violation_date") == day)
    totals = offenders.compute_owner_totals(
        offenders.count_daily_violations_by_plate(violations), vehicles
    )
    return _write(
        output,
        top_violators=offenders.top_violators(totals, top_n),
        summary=summaries.build_daily_summary(to_entries(violations)),
    )


def map_report(
    violations: DataFrame,
    road: Road,
    output: Place,
    thresholds: RouteSpeedThresholds = RouteSpeedThresholds(),
) -> Report:
    """Write the map tables: ``cameras``, ``routes`` and the overall ``network`` totals."""
    with cached(summaries.compute_camera_type_stats(to_entries(violations))) as stats:
        return _write(
            output,
            cameras=summaries.build_camera_summary(stats, road),
            routes=summaries.build_route_summary(stats, road, thresholds),
            network=summaries.build_network_summary(stats),
        )


def deployment_report(
    latency_logs: Mapping[str, DataFrame],
    progress_logs: Mapping[str, DataFrame],
    output: Place,
) -> Report:
    """Write the deployment ``comparison`` and the throughput ``series`` and ``histogram``.

    Both log mappings are keyed by deployment name.
    """
    deployments = list({**latency_logs, **progress_logs})
    latency = telemetry.union_deployment_logs(latency_logs)
    progress = telemetry.cast_progress_logs(
        telemetry.union_deployment_logs(progress_logs)
    )
    return _write(
        output,
        comparison=telemetry.compare_deployments(latency, progress, deployments),
        series=telemetry.build_throughput_series(progress),
        histogram=telemetry.build_throughput_histogram(progress, deployments),
    )
