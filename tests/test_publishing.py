"""Publishing the cameras' files. All rows, the broken ones too, are made up for the tests."""

import pytest
from pyspark.sql import DataFrameWriter

from roadpace.jobs.publishing import publish_camera_files, extract_published_events
from roadpace.schemas import CAMERA_FILE
from roadpace.sources.csv_files import read_camera_events
from roadpace.sources.feed import FolderFeed
from tests.comparison import assert_same_rows, get_plan_scans

VALID_CSV_LINE = "a, 01 ,P,noon,50"
PUBLISHED_ROW = ("camera-events-A", 1, 1, "A", 3, "a", "P", "noon", "50")
PUBLISHED_BLANK_ROW = (*PUBLISHED_ROW[:5], "", "", "", "")
INVALID_BATCH_ID_CASES = {
    "b,x,Q,noon,60": ("b", "x", 1, "Q", "noon", "60"),
    ",,,,": (None, None, 1, None, None, None),
}


@pytest.fixture
def publish(spark, tmp_path):
    def publish_lines(lines, **options):
        csv_path = tmp_path / "events/camera_id=1/events.csv"
        csv_path.parent.mkdir(parents=True)
        csv_path.write_text("\n".join([",".join(CAMERA_FILE.names), *lines, ""]))
        feed = FolderFeed(f"{tmp_path}/topics")
        publish_camera_files(
            spark, f"{tmp_path}/events", feed, str(tmp_path), **options
        )
        return extract_published_events(feed.read(spark)), spark.read.parquet(
            f"{tmp_path}/unbatched_rows"
        )

    return publish_lines


def spy_on_writes(monkeypatch, on_write):
    original_init = DataFrameWriter.__init__

    def spy_init(writer, df):
        on_write(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", spy_init)


@pytest.mark.parametrize("target_events", [None, 2])
def test_both_outputs_share_one_scan(
    spark, publish, tmp_path, monkeypatch, target_events
):
    scans = []
    spy_on_writes(monkeypatch, lambda df: scans.extend(get_plan_scans(df)))
    published_df, rejected_df = publish(
        [*[VALID_CSV_LINE] * 5, *INVALID_BATCH_ID_CASES], target_events=target_events
    )
    assert (published_df.count(), rejected_df.count()) == (5, 2)
    assert (scans.count("InMemoryTableScan"), scans.count("Scan csv")) == (2, 0)
    assert get_plan_scans(read_camera_events(spark, f"{tmp_path}/events")) == [
        "Scan csv"
    ]


@pytest.mark.parametrize(
    ("lines", "events"),
    [
        (
            [VALID_CSV_LINE, VALID_CSV_LINE, ",1,,,", *INVALID_BATCH_ID_CASES],
            [PUBLISHED_ROW, PUBLISHED_ROW, PUBLISHED_BLANK_ROW],
        ),
        ([*INVALID_BATCH_ID_CASES] * 2, []),
        ([], []),
    ],
)
def test_every_row_is_published_or_rejected(publish, lines, events):
    published_df, rejected_df = publish(lines)
    assert_same_rows(published_df, events)
    assert_same_rows(
        rejected_df,
        [
            INVALID_BATCH_ID_CASES[line]
            for line in lines
            if line in INVALID_BATCH_ID_CASES
        ],
    )


def test_publish_avoids_regex_matching_on_payloads(publish, monkeypatch, capsys):
    spy_on_writes(monkeypatch, lambda df: df.explain())
    publish([VALID_CSV_LINE])
    plans = capsys.readouterr().out
    assert "Contains(payload" in plans
    assert "RLIKE(payload" not in plans


@pytest.mark.parametrize(
    ("text", "payloads"),
    [
        (b"a\n\nb\n", ["a", "", "b"]),
        (b"a\r\nb\nc\r\r\nd\re\r", ["a", "b", "c\r", "d\re\r"]),
        (b"a\xc3\nb", ["a\N{REPLACEMENT CHARACTER}", "b"]),
        (b"", []),
    ],
)
def test_topic_file_supports_lf_and_crlf_line_endings(spark, tmp_path, text, payloads):
    (tmp_path / "topic=A").mkdir()
    (tmp_path / "topic=A/messages.txt").write_bytes(text)
    messages_df = FolderFeed(str(tmp_path)).read(spark)
    assert_same_rows(
        messages_df.select("message_id", "payload"), list(enumerate(payloads, 1))
    )
