"""Streaming upserts of registry updates into the vehicle table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadpace.operators.registry import (
    OWNER_COLUMNS,
    classify_update_lines,
    latest_registration,
    cast_registrations,
)
from roadpace.schemas import LONG, STRING, TIMESTAMP, VEHICLE, struct
from roadpace.sources.location import Place
from roadpace.sources.master_tables import MasterTables
from roadpace.sources.tables import cached
from roadpace.streaming.runner import StreamingJob
from roadpace.streaming.sinks import BatchLog

_CHANGE_SCHEMA = struct(
    struct(line_no=LONG),
    VEHICLE,
    outcome=STRING,
    previous_owner_name=STRING,
    previous_date=TIMESTAMP,
)


class RegistrationJob(StreamingJob):
    """Upserts a stream of registry lines into the vehicle table and logs each line's outcome."""

    name = "registration_changes"

    def __init__(self, spark: SparkSession, output: Place, master: MasterTables):
        super().__init__(output)
        self.master = master
        self.changes = BatchLog(spark, self.folder, _CHANGE_SCHEMA)

    def prepare(self, source: DataFrame) -> DataFrame:
        return cast_registrations(source)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        # Write the change log first and reuse it on retry, as the upsert may already be applied.
        batch_partition = str(batch_id)
        if batch_partition not in self.changes.table.partitions():
            with cached(batch):
                self.changes.write(
                    classify_update_lines(self.master.vehicles(), batch), batch_id
                )
        accepted_df = self.changes.read([batch_partition]).filter(
            col("outcome").isin("inserted", "updated")
        )
        self.master.upsert_vehicles(latest_registration(accepted_df))

    def read(self) -> DataFrame:
        return self.changes.read().drop(*OWNER_COLUMNS, "vehicle_type")
