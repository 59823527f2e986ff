"""Helpers to avoid rebuilding and re-evaluating column expressions."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.utils import get_active_spark_context

Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize an expression builder by Spark context and column names.

    Building a large expression takes hundreds of JVM calls, which every micro-batch would repeat.
    """
    cached_build = lru_cache(lambda spark_context, *col_names: build(*col_names))

    @wraps(build)
    def wrapper(*col_names: str) -> Built:
        return cached_build(get_active_spark_context(), *col_names)

    return wrapper


def evaluate_once(**columns: Column) -> Column:
    """Select the named expressions so that each is evaluated once per row.

    Predicate pushdown inlines projected expressions into filters, so a parse expression used by
    three filters runs four times. Spark cannot push down filters on a generator's output, and this
    generator yields exactly one row. Filters on other columns are still pushed down to the scan.
    """
    return inline(array(struct(*(expr.alias(name) for name, expr in columns.items()))))
