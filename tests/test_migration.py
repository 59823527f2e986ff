"""Copying tables through several formats. All rows are made up for the tests."""

import math

import pytest

from roadpace.jobs import migration
from roadpace.plans import storage
from roadpace.schemas import DOUBLE, STRING, TIMESTAMP, struct
from roadpace.sources.location import Location
from tests.builders import THREE_CAMERAS, at, frame, write_tables
from tests.comparison import assert_same_rows, get_plan_scans

# These column names deliberately collide with the comparison's internal columns.
LOG_SCHEMA = struct(side=STRING, row=STRING, cell_0=TIMESTAMP, surplus=DOUBLE)
NULL_ROW = (None, None, None, None)
EDGE_CASE_ROWS = [
    *[NULL_ROW] * 2,
    *[("a", "", at("08:00:00.000001"), math.nan)] * 3,
    ("", None, at("09:00:00"), 0.0),
    (None, "a", None, -0.0),
]


@pytest.fixture
def migrate(spark, tmp_path):
    def migrate_log(rows, *targets):
        frame(spark, LOG_SCHEMA, rows).write.parquet(f"{tmp_path}/log.parquet")
        locations = (
            Location(str(tmp_path), *spec) for spec in [("parquet",), *targets]
        )
        return migration.migrate_tables(spark, {"log": LOG_SCHEMA}, *locations)

    return migrate_log


def test_validates_both_copies_in_one_comparison_without_parsing_json(
    spark, tmp_path, monkeypatch
):
    original_differing_rows = migration.differing_rows
    scans = []

    def spy_differing_rows(*dfs):
        diff_df = original_differing_rows(*dfs)
        scans.append(get_plan_scans(diff_df))
        return diff_df

    monkeypatch.setattr(migration, "differing_rows", spy_differing_rows)
    storage.migrate_tables(spark, write_tables(tmp_path, cameras=THREE_CAMERAS))
    expected = ["Scan parquet", "InMemoryTableScan", "Scan orc"]
    assert scans == [expected] * len(storage.DEPLOYMENT_TABLES)


@pytest.mark.parametrize(
    ("rows", "figures"),
    [
        (EDGE_CASE_ROWS, [(7, 3, 2), (7, 3, 2), (7, 3, 2), (7, 2, 2)]),
        ([], [(0, 0, 0)] * 4),
    ],
)
def test_migration_preserves_nulls_duplicates_and_empty_tables(migrate, rows, figures):
    migrated_tables = migrate(rows, ("json",), ("orc",))
    assert get_plan_scans(migrated_tables["log"]) == ["Scan orc"]
    assert_same_rows(
        migration.profile_tables(migrated_tables),
        [("log", column, *stats) for column, stats in zip(LOG_SCHEMA.names, figures)],
    )


@pytest.mark.parametrize("step", [1, -1])
def test_mismatch_error_identifies_lossy_format(spark, tmp_path, migrate, step):
    lossy_target = Location(
        f"{tmp_path}/log.json", "json", {"timestampFormat": "yyyy-MM-dd"}
    )
    with pytest.raises(
        migration.CopyMismatchError, match="^4 distinct rows of log differ as json$"
    ):
        migrate(
            EDGE_CASE_ROWS,
            *[(lossy_target.format, lossy_target.options), ("orc",)][::step],
        )
    copy_df = spark.read.load(
        lossy_target.path,
        lossy_target.format,
        LOG_SCHEMA,
        **lossy_target.spark_options(),
    )
    assert get_plan_scans(copy_df) == ["Scan json"]


@pytest.mark.parametrize("last", ["parquet", "json"])
def test_rejects_target_that_would_overwrite_upstream_table(migrate, tmp_path, last):
    with pytest.raises(ValueError, match="must differ"):
        migrate(EDGE_CASE_ROWS, ("json",), (last,))
    assert [path.name for path in tmp_path.iterdir()] == ["log.parquet"]


def test_row_diff_compares_duplicate_counts_and_null_positions(spark):
    left_row = ("a", None, None, None)
    right_row = (None, "a", None, None)
    left_df = frame(spark, LOG_SCHEMA, [NULL_ROW, NULL_ROW, left_row])
    right_df = frame(spark, LOG_SCHEMA, [NULL_ROW, right_row])
    assert_same_rows(
        migration.differing_rows(left_df, right_df),
        [(NULL_ROW, 1), (left_row, 1), (right_row, -1)],
    )
    assert_same_rows(
        migration.differing_rows(left_df, left_df, right_df),
        [(NULL_ROW, 0, 1), (left_row, 0, 1), (right_row, 0, -1)],
    )
