"""SQL specifications of the queries in :mod:`roadpace.plans.storage`."""

from roadpace.plans.inputs import TABLES
from roadpace.plans.inputs_sql import STORED_VIOLATIONS
from roadpace.plans.storage import DEPLOYMENT_TABLES
from roadpace.schemas import RECORD_ENTRY_SCHEMA


def _build_column_profile_query(
    table_name: str, column_name: str, source_table: str, expr: str
) -> str:
    return f"""
    SELECT '{table_name}' AS table_name, '{column_name}' AS column_name, count(*) AS row_count,
           count(*) - count({expr}) AS null_count, count(DISTINCT {expr}) AS distinct_count
    FROM {source_table}"""


_COLUMN_PROFILE_QUERIES = [
    _build_column_profile_query(table, column, table, column)
    for table in DEPLOYMENT_TABLES
    for column in TABLES[table].names
    if column != "violations"
]
_ENTRY_FIELD_PROFILE_QUERIES = [
    _build_column_profile_query(
        "violation_records", f"violations.{field}", "stored", field
    )
    for field in RECORD_ENTRY_SCHEMA.names
]

MIGRATE_TABLES = f"WITH {STORED_VIOLATIONS} " + " UNION ALL ".join(
    _COLUMN_PROFILE_QUERIES + _ENTRY_FIELD_PROFILE_QUERIES
)
