"""Files, feeds and stored tables. Names, addresses and broker hosts are made up for the tests."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import (
    avg,
    col,
    lit,
    sort_array,
    spark_partition_id,
    timestamp_millis,
)
from pyspark.sql.types import BinaryType

from roadpace.jobs.enforcement import export_violations
from roadpace.jobs.master_data import load_master_data, merge_registrations
from roadpace.operators import offenders, records
from roadpace.operators.detection import normalize_instant
from roadpace.operators.records import flatten_records
from roadpace.schemas import (
    CAMERA_FILE,
    INT,
    LONG,
    REGISTRATION_LINE,
    REJECT_SCHEMA,
    STRING,
    TIMESTAMP,
    VEHICLE,
    VIOLATION_SCHEMA,
    VIOLATION_RECORD_SCHEMA,
    struct,
)
from roadpace.sources import csv_files
from roadpace.sources.feed import (
    FolderFeed,
    KafkaFeed,
    from_kafka_records,
    to_kafka_records,
    iter_kafka_record_chunks,
)
from roadpace.sources.location import Location
from roadpace.sources.master_tables import InvalidCameraFile, MasterTables
from roadpace.sources.quarantine import Quarantine
from roadpace.sources.scratch import ScratchSpace, materialize, get_checkpoint_dir
from roadpace.sources.tables import write_table
from roadpace.sources.violation_store import ViolationStore
from tests.builders import to_violation_records, at, frame, instant
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows

CAMERA_CSV = (
    "camera_id,latitude,longitude,position,speed_limit\n1,0,0,1,110\n2,0,0.009,2,110\n"
)
REGISTRY_CSV = (
    "owner_name,car_plate,note,owner_addr,vehicle_type,registration_date\n"
    "Old Owner,007,,,Van,2020-01-01\n"
    '" Zoë ""Z"" Vale",007,x,"1 High St,\nTown",,2024-01-01T08:00:00\n'
    "Tied Owner,007,,,Van,2024-01-01 08:00:00\n"
    "No Plate,,,,Van,2024-01-01\n"
)
EXPECTED_VEHICLE = ("007", ' Zoë "Z" Vale', "1 High St,\nTown", None, at("08:00:00"))
FIRST, SECOND, NEXT_DAY = (
    instant("P", 1, time, 120)
    for time in (at("08:00:00"), at("09:00:00"), at("08:00:00", 2))
)


def write_text_file(directory, filename, text):
    path = directory / filename
    path.write_bytes(text.encode())
    return str(path)


def load(spark, directory, cameras=CAMERA_CSV, registry=REGISTRY_CSV):
    csv_paths = write_text_file(directory, "cameras.csv", cameras), write_text_file(
        directory, "registry.csv", registry
    )
    return load_master_data(spark, *csv_paths, str(directory / "master"))


def test_master_data_load_maps_columns_by_header_and_overwrites_tables(spark, tmp_path):
    load(spark, tmp_path, CAMERA_CSV + "3,0,1,3,90\n", REGISTRY_CSV + "Gone,XYZ,,,,\n")
    master_tables = load(spark, tmp_path)
    assert collect_rows(master_tables.vehicles()) == [EXPECTED_VEHICLE]
    assert_same_rows(
        master_tables.cameras(),
        [(1, 0.0, 0.0, 1.0, 110.0), (2, 0.0, 0.009, 2.0, 110.0)],
    )


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("2,0,1,3,90", "2 is repeated"),
        ("3,0,1,3,fast", "3 lacks"),
        ("3,0,1,3,0", "3 lacks"),
    ],
)
def test_invalid_camera_file_raises_and_leaves_tables_unchanged(
    spark, tmp_path, line, complaint
):
    master_tables = load(spark, tmp_path)
    with pytest.raises(InvalidCameraFile, match=complaint):
        load(spark, tmp_path, CAMERA_CSV + line, REGISTRY_CSV + "New,XYZ,,,,\n")
    assert master_tables.cameras().count() == 2
    assert collect_rows(master_tables.vehicles()) == [EXPECTED_VEHICLE]


def test_merge_registrations_is_idempotent(spark, tmp_path):
    master_tables = load(spark, tmp_path)
    updates = [
        (1, "007", "Buyer", "", "Van", "2024-01-02"),
        (2, "NEW", "Other", "", "", ""),
    ]
    expected_vehicles = [
        ("007", "Buyer", None, "Van", at("00:00:00", 2)),
        ("NEW", "Other", None, None, None),
    ]
    for outcomes in (["updated", "inserted"], ["unchanged", "unchanged"]):
        merge_registrations(master_tables, frame(spark, REGISTRATION_LINE, updates))
        expected = [
            (*vehicle, outcome) for vehicle, outcome in zip(expected_vehicles, outcomes)
        ]
        assert_same_rows(master_tables.vehicle_outcomes(), expected)


def test_upsert_writes_only_changed_rows_and_reports_only_latest_outcomes(
    spark, tmp_path
):
    vehicles = [
        (f"P{index}", "Lessor", None, None, at("08:00:00")) for index in range(50)
    ]
    master_tables = MasterTables(spark, str(tmp_path))
    master_tables.replace_vehicles(frame(spark, VEHICLE, vehicles))
    for index in (1, 2):
        files_before = set(master_tables.vehicles().inputFiles())
        vehicles[index] = (f"P{index}", "Buyer", None, None, at("09:00:00"))
        master_tables.upsert_vehicles(frame(spark, VEHICLE, vehicles[:10]))
        assert files_before < set(master_tables.vehicles().inputFiles())
        assert (
            spark.read.parquet(
                *set(master_tables.vehicles().inputFiles()) - files_before
            ).count()
            == 1
        )
        changed_df = master_tables.vehicle_outcomes().filter("outcome != 'unchanged'")
        assert collect_rows(changed_df) == [(*vehicles[index], "updated")]
    master_tables.compact()
    assert master_tables.changes.read().isEmpty()
    assert_same_rows(master_tables.vehicles(), vehicles)


def test_large_camera_file_is_splittable_in_single_line_mode(spark, tmp_path):
    lines = "".join(f'e{index},1,"P,{index}",t,9\n' for index in range(2000))
    paths_by_camera = {
        1: write_text_file(
            tmp_path, "a.csv", ",".join(CAMERA_FILE.names) + "\n" + lines
        )
    }
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    events_df = csv_files.read_camera_events(session, paths_by_camera, single_line=True)
    assert events_df.select(spark_partition_id()).distinct().count() > 5
    assert_same_rows(events_df, csv_files.read_camera_events(session, paths_by_camera))


def test_reads_explicit_camera_paths_with_different_column_layouts(spark, tmp_path):
    unix_csv = "batch_id,event_id,car_plate,timestamp,speed_reading\n1,a, P ,t,9\n"
    windows_csv = "\ufeffevent_id,lane,batch_id,car_plate,timestamp,speed_reading\r\nb,2,,Q,t,8\r\n"
    paths_by_camera = {
        1: write_text_file(tmp_path, "a.csv", unix_csv),
        2: write_text_file(tmp_path, "b.csv", windows_csv),
    }
    assert_same_rows(
        csv_files.read_camera_events(spark, paths_by_camera),
        [("a", "1", 1, " P ", "t", "9"), ("b", None, 2, "Q", "t", "8")],
    )


def test_folder_feed_retains_all_published_messages(spark, tmp_path):
    feed = FolderFeed(str(tmp_path))
    messages = [("camera-events-A", '{"plate": "Ö\\n1"}'), ("camera-events-27", "{}")]
    for _ in range(2):
        feed.publish(frame(spark, struct(topic=STRING, payload=STRING), messages))
    assert_same_rows(feed.read(spark).select("topic", "payload"), messages * 2)


def test_folder_feed_preserves_line_and_batch_order(spark, tmp_path):
    (tmp_path / "topic=by-hand").mkdir()
    write_text_file(
        tmp_path / "topic=by-hand",
        "a.txt",
        "".join(f"{index}\r\n" for index in range(30)),
    )
    envelopes = [
        ("packed", batch_id, str(batch_id)) for batch_id in reversed(range(20_000))
    ]
    schema = struct(topic=STRING, batch_id=LONG, payload=STRING)
    FolderFeed(str(tmp_path)).publish(frame(spark, schema, envelopes).coalesce(1))
    for topic, count in (("by-hand", 30), ("packed", 20_000)):
        received_df = (
            FolderFeed(str(tmp_path), (topic,))
            .read(spark)
            .orderBy("received_at", "message_id")
        )
        assert [int(row.payload) for row in received_df.collect()] == list(range(count))


def test_folder_feed_round_trips_arbitrary_payloads_and_topic_names(spark, tmp_path):
    payloads = ["\ufeff{}", None, "", "a\nb", "\r", "\x1e[1]", " ", ""]
    topics = ["", "a/b=c", "100% é+ 🙂*", "_x"]
    messages = [
        (message_id, topic, payload)
        for topic in topics
        for message_id, payload in enumerate(payloads, 8188)
    ]
    feed = FolderFeed(str(tmp_path))
    feed.publish_numbered(
        frame(spark, struct(message_id=LONG, topic=STRING, payload=STRING), messages)
    )
    assert_same_rows(feed.read(spark).drop("received_at"), messages)


def test_kafka_reader_defaults_to_all_camera_topics_and_earliest_offsets():
    assert KafkaFeed("broker.invalid:9092").reader_options() == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribePattern": "camera-events-.*",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
    custom_options = KafkaFeed(
        "broker.invalid:9092", ("a", "b"), "latest", 500
    ).reader_options()
    assert (custom_options["subscribe"], custom_options["maxOffsetsPerTrigger"]) == (
        "a,b",
        "500",
    )


def test_converts_kafka_records_to_feed_messages(spark):
    schema = struct(
        value=BinaryType(),
        topic=STRING,
        partition=INT,
        offset=LONG,
        timestamp=TIMESTAMP,
    )
    kafka_records = [
        ("é".encode(), "t", partition, 5, at("08:00:00")) for partition in (0, 1)
    ]
    expected = [(message_id, "t", at("08:00:00"), "é") for message_id in (5, 2**48 + 5)]
    assert_same_rows(from_kafka_records(frame(spark, schema, kafka_records)), expected)


def test_kafka_records_are_ordered_by_batch_id_within_topic(spark):
    envelopes = [
        (topic, batch_id, str(batch_id)) for batch_id in (10, 2, 7, 1) for topic in "ab"
    ]
    envelopes_df = frame(
        spark, struct(topic=STRING, batch_id=LONG, payload=STRING), envelopes
    )
    kafka_records = collect_rows(to_kafka_records(envelopes_df))
    assert [value for topic, value in kafka_records if topic == "a"] == [
        "1",
        "2",
        "7",
        "10",
    ]


def test_kafka_chunks_split_ordered_batch_ranges_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    envelopes = [
        ("a", batch_id, str(batch_id))
        for batch_id in (*range(60), *range(10**12, 10**12 + 20))
    ]
    envelopes_df = frame(
        session, struct(topic=STRING, batch_id=LONG, payload=STRING), envelopes
    )
    emitted_batch_ids = []
    for chunk_df in iter_kafka_record_chunks(
        envelopes_df, senders=8, batches_per_wave=40
    ):
        batch_ids, partition_ids = zip(
            *collect_rows(
                chunk_df.select(col("value").cast(LONG), spark_partition_id())
            )
        )
        assert len(set(partition_ids)) > 1 and max(batch_ids) - min(batch_ids) < 40
        emitted_batch_ids += sorted(batch_ids)
    assert emitted_batch_ids == [batch_id for _, batch_id, _ in envelopes]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_write_table_round_trips_each_file_format(spark, tmp_path, file_format):
    written_df = write_table(
        frame(spark, VIOLATION_SCHEMA, [FIRST]),
        Location(f"{tmp_path}/out", file_format),
    )
    assert collect_rows(written_df) == [FIRST]


def test_store_merge_skips_duplicates_and_preserves_other_date_partitions(
    spark, tmp_path
):
    store = ViolationStore(spark, str(tmp_path))
    store.merge(frame(spark, VIOLATION_SCHEMA, [FIRST, NEXT_DAY]))
    files_before = store.records(["2024-01-02"]).inputFiles()
    store.merge(frame(spark, VIOLATION_SCHEMA, [SECOND, FIRST]))
    assert_same_rows(store.records(), to_violation_records([FIRST, SECOND, NEXT_DAY]))
    assert store.records(["2024-01-02"]).inputFiles() == files_before


def test_large_daily_record_fits_in_single_row(spark, tmp_path):
    readings_df = spark.range(210_000).select(
        lit("P").alias("car_plate"),
        (col("id") % 3).alias("camera_id"),
        timestamp_millis(col("id") * 400).alias("event_time"),
        lit(120.0).alias("speed_reading"),
    )
    store = ViolationStore(spark, str(tmp_path))
    store.merge(normalize_instant(readings_df))
    merged_df = records.merge_daily_records(
        store.records(), normalize_instant(readings_df)
    )
    for records_df in (store.entries(), store.record("P", date(1970, 1, 1)), merged_df):
        assert collect_rows(offenders.count_daily_violations_by_plate(records_df)) == [
            ("P", date(1970, 1, 1), 210_000)
        ]
    assert merged_df.filter(col("violations") == sort_array("violations")).count() == 1
    assert store.record("Q", date(1970, 1, 1)).isEmpty()


def test_record_exceeding_max_entries_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(records, "MAX_RECORD_ENTRIES", 1)
    with pytest.raises(Exception, match="record of P does not fit"):
        records.build_daily_records(
            frame(spark, VIOLATION_SCHEMA, [FIRST, SECOND])
        ).collect()


def test_retrying_failed_compaction_restores_entries(spark, tmp_path, monkeypatch):
    store = ViolationStore(spark, str(tmp_path))
    for violation in (FIRST, SECOND):
        store.merge(frame(spark, VIOLATION_SCHEMA, [violation]))

    def fail_between_delete_and_rename(df):
        store.entry_table.replace(df.limit(0))
        raise OSError("storage went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            store.entry_table, "replace_partitions", fail_between_delete_and_rename
        )
        store.compact()
    store.compact()
    assert_same_rows(store.records(), to_violation_records([FIRST, SECOND]))
    assert len(store.entries().inputFiles()) == 1


def test_quarantine_deduplicates_by_event_id_or_full_row_when_id_is_null(
    spark, tmp_path
):
    def make_rejected_row(event_id, speed):
        return (1, 1, "A", event_id, "P", None, None, speed, "invalid_timestamp")

    quarantine = Quarantine(spark, str(tmp_path))
    quarantine.add(
        frame(
            spark,
            REJECT_SCHEMA,
            [
                make_rejected_row("a", 5.0),
                make_rejected_row(None, None),
                make_rejected_row(None, None),
            ],
        )
    )
    second_batch = [
        make_rejected_row("a", 1.0),
        make_rejected_row("b", 1.0),
        make_rejected_row(None, None),
        make_rejected_row(None, 2.0),
    ]
    quarantine.add(frame(spark, REJECT_SCHEMA, second_batch))
    assert_same_rows(
        quarantine.read(), [make_rejected_row("a", 5.0), *second_batch[1:]]
    )


def test_export_overwrites_previous_output_and_partitions_by_date(spark, tmp_path):
    export_violations(
        frame(spark, VIOLATION_RECORD_SCHEMA, to_violation_records([NEXT_DAY])),
        str(tmp_path),
    )
    exported_df = export_violations(
        frame(spark, VIOLATION_RECORD_SCHEMA, to_violation_records([FIRST])),
        str(tmp_path),
    )
    assert collect_rows(exported_df) == [FIRST]
    assert [path.name for path in tmp_path.glob("*/*=*")] == [
        "violation_date=2024-01-01"
    ]


def test_flatten_records_allows_nested_schema_pruning(spark, sample_dir):
    records_df = spark.read.parquet(f"{sample_dir}/violation_records.parquet")
    plan = get_physical_plan(flatten_records(records_df).agg(avg("speed_reading")))
    assert "ReadSchema: struct<violations:array<struct<speed_reading:double>>>" in plan


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in materialize(spark.range(3), "test").inputFiles()
    )


def test_scratch_space_cleans_up_only_its_own_tables(spark):
    external_df = materialize(spark.range(3), "test")
    with ScratchSpace(spark) as scratch:
        scratch_file = Path(
            urlparse(scratch.materialize(external_df, "test").inputFiles()[0]).path
        )
        assert scratch_file.exists()
    assert not scratch_file.parent.exists() and external_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
