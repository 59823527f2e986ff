"""Tests that retries are idempotent when a task fails after all its work, including file writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import GroupedData
from pyspark.sql.classic.dataframe import DataFrame

from roadpace.llm import queries
from tests.comparison import assert_same_rows, collect_rows


@contextmanager
def first_attempts_failing(failures: Path) -> Iterator[None]:
    """Fail each Python task once after its UDF completes, writing a marker file to ``failures``."""
    original_map_in_arrow = DataFrame.mapInArrow
    original_apply_in_arrow = GroupedData.applyInArrow

    def fail_first_attempt():
        task_context = TaskContext.get()
        if task_context.attemptNumber() == 0:
            (failures / str(task_context.taskAttemptId())).touch()
            raise RuntimeError("a failure made up for the test")

    def failing_map_in_arrow(df, func, schema):
        def apply(batches):
            yield from func(batches)
            fail_first_attempt()

        return original_map_in_arrow(df, apply, schema)

    def failing_apply_in_arrow(grouped_data, func, schema):
        def apply(group):
            result = func(group)
            fail_first_attempt()
            return result

        return original_apply_in_arrow(grouped_data, apply, schema)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "mapInArrow", failing_map_in_arrow)
        patch.setattr(GroupedData, "applyInArrow", failing_apply_in_arrow)
        yield


@pytest.mark.parametrize(
    "query",
    [
        queries.language_model_scores,
        queries.near_duplicate_groups,
        queries.packed_pieces,
        queries.written_token_segments,
    ],
)
def test_task_retries_are_idempotent(spark, sample_dir, tmp_path, query):
    # Exclude the shard column because token shard names change on every write.
    expected = collect_rows(query(spark, sample_dir).drop("shard"))
    with first_attempts_failing(tmp_path):
        assert_same_rows(query(spark, sample_dir).drop("shard"), expected)
    assert any(tmp_path.iterdir())
