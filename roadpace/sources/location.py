"""Table storage locations and formats."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from pathlib import Path

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession

from roadpace.sources.csv_files import CSV_OPTIONS

_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Options each format needs for a lossless write/read round trip.
_FORMAT_OPTIONS = {
    "json": _TIMESTAMP_OPTIONS,
    "csv": {**CSV_OPTIONS, **_TIMESTAMP_OPTIONS},
}
# Entries Spark creates in a table directory: data files, partitions, markers and staging dirs.
_TABLE_ENTRY_PATTERN = re.compile(r"part-\d|\w+=|_|\.spark-staging-")


def resolve_hadoop_path(
    spark_context: SparkContext, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark_context._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark_context._jsc.hadoopConfiguration()),
        hadoop_path,
    )


@dataclass(frozen=True)
class Location:
    """A directory, with the Spark data source format and options shared by its tables.

    ``location / "name"`` returns a subdirectory. A plain path is accepted wherever a location is
    expected and defaults to Parquet.
    """

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, place: "Place") -> "Location":
        """Convert a path to a ``Location``, or return an existing ``Location`` unchanged."""
        return place if isinstance(place, Location) else cls(place)

    def __truediv__(self, name: str) -> "Location":
        return replace(self, path=f"{self.path.rstrip('/')}/{name}")

    def spark_options(self) -> dict[str, str]:
        """Return the options for Spark readers and writers."""
        return {**_FORMAT_OPTIONS.get(self.format, {}), **self.options}

    def names(self, spark: SparkSession) -> list[str]:
        """List the names of the directory's direct children, on any Hadoop file system."""
        fs, hadoop_path = resolve_hadoop_path(spark.sparkContext, self.path)
        if not fs.exists(hadoop_path):
            return []
        return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]

    def resolved(self, spark: SparkSession) -> str:
        """Return the canonical URI, resolving relative paths and local symlinks."""
        fs, hadoop_path = resolve_hadoop_path(spark.sparkContext, self.path)
        uri = fs.makeQualified(hadoop_path).toUri()
        is_local = uri.getScheme() == "file"
        return Path(uri.getPath()).resolve().as_uri() if is_local else uri.toString()

    def require_replaceable(self, spark: SparkSession) -> None:
        """Raise ``ValueError`` if an overwrite would delete files unrelated to a Spark table."""
        for name in self.names(spark):
            if not _TABLE_ENTRY_PATTERN.match(name):
                raise ValueError(
                    f"will not replace {self.path}: {name} is no part of a table"
                )


Place = Location | str
