"""The commands, from CSV files to reports. Plates and people are made up for the tests."""

import shlex
from datetime import date

import pytest

from roadpace.cli import main
from roadpace.schemas import CAMERA, VIOLATION_SCHEMA, VIOLATION_RECORD_SCHEMA
from tests.builders import (
    THREE_CAMERAS,
    to_violation_records,
    at,
    average,
    frame,
    instant,
)
from tests.comparison import assert_same_rows, collect_rows

EVENT_HEADER = "event_id,batch_id,car_plate,timestamp,speed_reading\n"
REGISTRY_HEADER = (
    "line_no,car_plate,owner_name,owner_addr,vehicle_type,registration_date\n"
)
FILES = {
    "cameras.csv": (
        "camera_id,latitude,longitude,position_km,speed_limit\n1,0,0,1,110\n2,0,0.009,2,110\n"
    ),
    "overrides.csv": "camera_id,speed_limit,window_seconds\n1,90,\n",
    "registry.csv": REGISTRY_HEADER + "1,P,Ann Vale,1 High St,Van,2020-01-01\n",
    "resale.csv": REGISTRY_HEADER + "1,P,Bo Reed,2 Low Rd,Van,2021-01-01\n",
    "updates/a.csv": REGISTRY_HEADER + "1,P,Cy Moss,3 Mid Ln,Van,2022-01-01\n",
    "events/camera_id=1/a.csv": EVENT_HEADER
    + "a,1,P,2024-01-01T08:00:00,100\nb,?,P,,\n",
    "events/camera_id=2/a.csv": EVENT_HEADER
    + "c,1,P,2024-01-01T08:00:30,100\nd,2,P,never,1\n",
}
VIOLATIONS = [instant("P", 1, at("08:00:00"), 100), average("P", 1, at("08:00:00"), 30)]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    root = tmp_path_factory.mktemp("cli")
    for name, text in FILES.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(text)
    return root


@pytest.fixture(scope="module")
def run(spark, folder):
    """Run the full pipeline once and return a CLI runner that expands ``@`` to ``folder``."""

    def run_command(command):
        main([arg.replace("@", f"{folder}/") for arg in shlex.split(command)])

    run_command(
        "run-all --cameras @cameras.csv --registry @registry.csv --events @events"
        " --overrides @overrides.csv --output @all"
    )
    return run_command


@pytest.fixture
def table(spark, folder):
    return lambda path, *columns: collect_rows(
        spark.read.parquet(f"{folder}/{path}").select(*columns)
    )


def test_run_all(run, table):
    assert table("all/daily_report/top_violators", "*") == [
        (date(2024, 1, 1), 1, "Ann Vale", "1 High St", 2)
    ]
    assert table("all/unbatched_rows", "event_id") == [("b",)]
    assert table("all/quarantine", "event_id", "invalid_reason") == [
        ("d", "invalid_timestamp")
    ]


def test_publish_enforce_repair_and_compare_deployments(run, table):
    road_args = "--master-data @all/master --overrides @overrides.csv"
    run(
        "publish --camera-events 1 @events/camera_id=1/a.csv --feed-folder @topics --output @live"
    )
    run(f"enforce --feed-folder @topics {road_args} --output @live")
    assert table("live/violations/entries", *VIOLATION_SCHEMA.names) == VIOLATIONS[:1]

    run(
        "publish --camera-events 2 @events/camera_id=2/a.csv --feed-folder @topics --output @live"
    )
    run(f"repair --feed-folder @topics {road_args} --output @live")
    assert_same_rows(
        table("live/violations/entries", *VIOLATION_SCHEMA.names), VIOLATIONS
    )

    run(
        "deployment-report --deployment test @live/latency @live/progress --output @deployments"
    )
    assert table("deployments/comparison", "deployment", "latency_count") == [
        ("test", 1)
    ]


def test_watch(run, table):
    views = "leaderboard passages watermarked_passages"
    feed_args = (
        "--feed-folder @all/topics --topic camera-events-A --topic camera-events-B"
    )
    run(f"watch {views} {feed_args} --master-data @all/master --output @views")
    for path in ("views/passages/pairs", "views/watermarked_passages"):
        assert table(path, "event_id_start", "event_id_end") == [("a", "c")]


def test_import_backfill_and_export(spark, folder, run, table):
    historical = instant("Q", 2, at("07:00:00"), 150)
    frame(
        spark, VIOLATION_RECORD_SCHEMA, to_violation_records([historical])
    ).write.parquet(f"{folder}/older")
    run("import-records --records @older --store @batch/violations")
    run("backfill --events @events --master-data @all/master --output @batch")
    run("export --store @batch/violations --output @batch")
    assert_same_rows(
        table("batch/flat_violations", *VIOLATION_SCHEMA.names),
        [historical, VIOLATIONS[1]],
    )
    run("compact-store --store @batch/violations --date 2024-01-01")
    daily_records = table("batch/violations/records", *VIOLATION_RECORD_SCHEMA.names)
    assert_same_rows(daily_records, to_violation_records([historical, VIOLATIONS[1]]))


def test_land_and_replay_quarantine(spark, folder, run, table):
    run("land --feed-folder @all/topics --table-format orc --output @landed")
    assert spark.read.orc(f"{folder}/landed/detections").count() == 3
    run(
        "replay-quarantine --feed-folder @all/topics --master-data @all/master --output @again"
    )
    assert table("again/replayed_rejects", "event_id", "invalid_reason") == [
        ("d", "invalid_timestamp")
    ]


def test_migrate(awkward_dir, folder, run):
    run(f"migrate cameras --data-dir {awkward_dir} --target-format csv --output @moved")
    assert list((folder / "moved/cameras.csv").glob("*.csv"))
    lossy_args = "--target-format json --target-option timestampFormat yyyy-MM-dd"
    with pytest.raises(SystemExit, match="rows of local_latency differ"):
        run(
            f"migrate local_latency --data-dir {awkward_dir} {lossy_args} --output @moved"
        )
    with pytest.raises(SystemExit, match="must differ"):
        run("migrate cameras --data-dir @moved --output @moved/")


@pytest.mark.parametrize(
    "spelling", ["{}/./data", "{}/data/../data", "file://{}/data", "{}/link"]
)
def test_migrate_rejects_output_that_resolves_to_source(spark, run, tmp_path, spelling):
    frame(spark, CAMERA, THREE_CAMERAS).write.parquet(
        f"{tmp_path}/data/cameras.parquet"
    )
    (tmp_path / "link").symlink_to(tmp_path / "data")
    with pytest.raises(SystemExit, match="must differ"):
        run(
            f"migrate cameras --data-dir {tmp_path}/data --output {spelling.format(tmp_path)}"
        )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/data/cameras.parquet"), THREE_CAMERAS
    )


@pytest.mark.parametrize(
    ("command", "file"),
    [
        ("migrate cameras --data-dir {} --target-format csv", "cameras.csv"),
        ("export --store @all/violations", "flat_violations/notes.txt"),
        ("trend-report --store @all/violations", "series/notes.txt"),
    ],
)
def test_does_not_overwrite_user_files(awkward_dir, run, tmp_path, command, file):
    (tmp_path / file).parent.mkdir(exist_ok=True)
    (tmp_path / file).write_text("mine")
    with pytest.raises(SystemExit, match="will not replace"):
        run(f"{command.format(awkward_dir)} --output {tmp_path}")
    assert (tmp_path / file).read_text() == "mine"


def test_registry_commands(run, table):
    run(
        "load-master-data --cameras @cameras.csv --registry @registry.csv --master-data @master"
    )
    run("merge-registrations --registry @resale.csv --master-data @master")
    run("stream-registrations --registry @updates --master-data @master --output @log")
    assert table("log/registration_changes", "previous_owner_name") == [("Bo Reed",)]
    run("compact-vehicles --master-data @master")
    assert table("master/vehicles", "owner_name") == [("Cy Moss",)]


def test_reports(folder, run, table):
    store_args = "--store @all/violations"
    master_args = "--master-data @all/master"
    run(
        f"trend-report {store_args} --interval-minutes 60 --red-count 1 --output @trend"
    )
    assert table("trend/series", "bucket_end", "severity") == [(at("08:00:00"), "red")]
    run(f"map-report {store_args} {master_args} --output @map")
    assert table("map/routes", "violation_count", "severity") == [(1, "orange")]
    run(
        f"daily-report {store_args} {master_args} --date 2024-01-01 --format csv --output @day"
    )
    (report_file,) = (folder / "day/top_violators").glob("*.csv")
    assert (
        report_file.read_text().splitlines()[1] == "2024-01-01,1,Ann Vale,1 High St,2"
    )


def test_query(awkward_dir, run, table):
    run(f"query available_dates --data-dir {awkward_dir} --output @queries")
    assert (date(2024, 3, 9),) in table("queries/available_dates", "violation_date")


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        (
            "backfill --events @events --master-data @nowhere --output @nothing",
            "load-master-data",
        ),
        ("trend-report --store @nowhere --output @nothing", "no violations"),
        (
            "load-master-data --cameras @resale.csv --registry @x --master-data @nothing",
            "latitude",
        ),
    ],
)
def test_invalid_input_path_exits_without_writing_output(
    folder, run, command, complaint
):
    with pytest.raises(SystemExit, match=complaint):
        run(command)
    assert not (folder / "nothing").exists()
