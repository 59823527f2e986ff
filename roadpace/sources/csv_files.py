"""Readers for the CSV exports: the camera list, the vehicle registry and each camera's detections.

Files are UTF-8 with a header, and quoted fields may contain commas, quotes and line breaks.
Multiline CSV is not splittable, so a large export should be delivered as many files in one
directory. Camera files without embedded line breaks can be read with ``single_line``, which lets
Spark split each file across tasks.
"""

from collections.abc import Collection, Mapping
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id
from pyspark.sql.types import StructField, StructType

from roadpace.schemas import (
    CAMERA,
    CAMERA_EVENT,
    CAMERA_FILE,
    CAMERA_OVERRIDE,
    DOUBLE,
    LONG,
    REGISTRATION_LINE,
    STRING,
    struct,
)

# RFC 4180 with whitespace preserved. Shared by readers and writers.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the header's column names, or an empty list if the directory has no files yet."""
    try:
        return spark.read.options(**CSV_OPTIONS).csv(path).columns
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return []


def read_csv(
    spark: SparkSession,
    path: str,
    declared: StructType,
    optional: Collection[str] = (),
    single_line: bool = False,
) -> DataFrame:
    """Read the columns of the ``declared`` schema by name. Only ``optional`` ones may be missing.

    Columns may be in any order and extra columns are ignored, but all files must have the same
    header. Empty values and values that cannot be parsed as the declared type become null.
    """
    header = _read_header(spark, path) or declared.names
    if missing := [name for name in declared.names if name not in (*header, *optional)]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    file_schema = StructType(
        [
            declared[name] if name in declared.names else StructField(name, STRING)
            for name in header
        ]
    )
    reader = spark.read.options(**CSV_OPTIONS, enforceSchema="false").schema(
        file_schema
    )
    df = reader.option("multiLine", not single_line).csv(path)
    return df.select(*(name for name in declared.names if name in header))


def read_cameras(spark: SparkSession, path: str) -> DataFrame:
    """Read the camera list, accepting ``position`` as an alias for ``position_km``."""
    cameras = read_csv(
        spark, path, struct(CAMERA, position=DOUBLE), ("position", "position_km")
    )
    if "position_km" not in cameras.columns:
        cameras = cameras.withColumnRenamed("position", "position_km")
    return cameras.select(*CAMERA.names)


def read_overrides(spark: SparkSession, path: str) -> DataFrame:
    """Read the operator's per-camera speed limit and window overrides."""
    return read_csv(spark, path, CAMERA_OVERRIDE)


def read_registrations(spark: SparkSession, path: str) -> DataFrame:
    """Read a registry export, generating ``line_no`` in read order if the column is missing."""
    registrations = read_csv(spark, path, REGISTRATION_LINE, optional=["line_no"])
    if "line_no" not in registrations.columns:
        registrations = registrations.withColumn(
            "line_no", monotonically_increasing_id()
        )
    return registrations.select(*REGISTRATION_LINE.names)


def stream_registrations(spark: SparkSession, path: str) -> DataFrame:
    """Stream registry exports from a directory. Their columns must match the schema exactly."""
    reader = spark.readStream.options(**CSV_OPTIONS, enforceSchema="false")
    return reader.schema(REGISTRATION_LINE).csv(path)


def read_camera_events(
    spark: SparkSession, paths: str | Mapping[int, str], single_line: bool = False
) -> DataFrame:
    """Read camera detections, leaving all CSV fields as strings.

    Args:
        paths: A directory partitioned by ``camera_id=<id>``, or a mapping of camera id to path.
        single_line: Set if no field contains a line break, so files can be split across tasks.
    """
    read = partial(read_csv, spark, single_line=single_line)
    if isinstance(paths, str):
        events = read(paths, struct(CAMERA_FILE, camera_id=LONG))
    else:
        camera_dfs = (
            read(path, CAMERA_FILE).withColumn("camera_id", lit(camera_id).cast(LONG))
            for camera_id, path in paths.items()
        )
        events = reduce(DataFrame.unionByName, camera_dfs)
    return events.withColumnRenamed("timestamp", "event_time").select(
        *CAMERA_EVENT.names
    )
