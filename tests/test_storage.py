"""Tests for CSV and JSON I/O, versioned tables and scratch storage. Edge-case text is synthetic."""

import csv
from datetime import datetime

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sightline.plans.parallel import run_concurrently
from sightline.schemas import MAP_ENTRIES, REPORTS
from sightline.sources.csv_files import read_csv, write_csv
from sightline.sources.data_folder import DataFolder
from sightline.sources.folders import Folder
from sightline.sources.json_files import read_dump, read_lines
from sightline.sources.scratch import materialize, scratch_scope
from sightline.sources.versions import VersionStore
from sightline.sources.weekly_log import WeekPartitionedLog
from tests.support import (
    SPARK_JOB_ERRORS,
    NOON,
    assert_same_rows,
    entry,
    report,
    collect_tuples,
    table,
)

TEXT_FRAGMENTS = [*' ",\n\r\t\\#\0\ufeff\u2028é😀a', "\r\n", "null", "\\N", '""']
TEXT_STRATEGY = (
    st.none()
    | st.text(max_size=3)
    | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=5).map("".join)
)


@settings(max_examples=4, deadline=None, database=None)
@given(st.lists(st.tuples(TEXT_STRATEGY, TEXT_STRATEGY), min_size=60, max_size=120))
@example(
    [
        (first + second, second)
        for first in ["", *TEXT_FRAGMENTS]
        for second in ["", *TEXT_FRAGMENTS]
    ]
)
@example([("1998", "x" * 100_000)] * 2)
@example([])
def test_csv_round_trips_arbitrary_text(spark, tmp_path_factory, texts):
    pulled_at = datetime(2023, 3, 12, 2, 30, 0, 123_456)
    rows = [
        report(None, year=first, observed=second, pulled_datetime=pulled_at)
        for first, second in texts
    ]
    reports_df = table(spark, "report_history", rows)
    path = write_csv(reports_df, tmp_path_factory.mktemp("csv") / "reports.csv")
    assert_same_rows(read_csv(spark, path, REPORTS), collect_tuples(reports_df))


def test_csv_is_readable_by_other_tools(spark, tmp_path):
    text = ' say "hi",\r\nback\\slash '
    write_csv(
        table(spark, "report_history", [report(1, a_and_g_references=text)]),
        tmp_path / "r",
    )
    [file] = (tmp_path / "r").glob("*.csv")
    with file.open(newline="", encoding="utf-8") as lines:
        assert [row["a_&_g_references"] for row in csv.DictReader(lines)] == [text]


def test_reads_csv_written_by_other_tools(spark, tmp_path):
    file = tmp_path / "entries.csv"
    row = '7,"a ""b""",,2001-07-04T14:00:00+02:00,1.5,-2,c,2024-01-05'
    file.write_bytes(f"{','.join(MAP_ENTRIES.names)}\r\n{row}\r\n".encode())
    expected = entry(7, 1.5, -2.0, title='a "b"', classification=None, hexid="c")
    assert collect_tuples(read_csv(spark, file, MAP_ENTRIES)) == [
        tuple(expected.values())
    ]
    assert dict(read_csv(spark, file).dtypes)["latitude"] == "double"


@pytest.mark.parametrize(
    "header, row",
    [
        (
            ",".join(MAP_ENTRIES.names).replace(
                "latitude,longitude", "longitude,latitude"
            ),
            "7,,,,1,2,,",
        ),
        (",".join(MAP_ENTRIES.names), "seven,,,,1,2,,"),
        (",".join(MAP_ENTRIES.names), "7,,,soon,1,2,,"),
    ],
)
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, header, row):
    (tmp_path / "entries.csv").write_text(f"{header}\n{row}\n")
    with pytest.raises(SPARK_JOB_ERRORS):
        read_csv(spark, tmp_path / "entries.csv", MAP_ENTRIES).collect()


def test_write_csv_can_overwrite_its_input_path(spark, tmp_path):
    path = write_csv(
        table(spark, "geocoded_history", [entry(1), entry(2)]), tmp_path / "e.csv"
    )
    write_csv(read_csv(spark, path, MAP_ENTRIES).where("number = 2"), path)
    assert collect_tuples(
        read_csv(spark, path, MAP_ENTRIES), "number", "timestamp"
    ) == [(2, NOON)]


def test_failed_write_leaves_existing_table_readable(spark, tmp_path):
    warehouse = DataFolder(spark, tmp_path)
    assert warehouse.current("geocoded_history").count() == 0
    existing_df = warehouse.publish(
        "geocoded_history", table(spark, "geocoded_history", [entry(1)])
    )
    failing_df = existing_df.withColumn(
        "title", F.raise_error("stopped").cast("string")
    )
    with pytest.raises(SPARK_JOB_ERRORS):
        warehouse.publish("geocoded_history", failing_df)
    with pytest.raises(SPARK_JOB_ERRORS):
        write_csv(failing_df, warehouse.csv_path("geocoded_history"))
    assert collect_tuples(warehouse.current("geocoded_history")) == collect_tuples(
        existing_df
    )
    csv_rows = collect_tuples(
        read_csv(spark, warehouse.csv_path("geocoded_history"), MAP_ENTRIES)
    )
    assert csv_rows == collect_tuples(existing_df)


def test_crash_between_renames_leaves_existing_data_readable(
    spark, tmp_path, monkeypatch
):
    path = write_csv(table(spark, "geocoded_history", [entry(1)]), tmp_path / "e.csv")
    original_rename = Folder._rename

    def fail_on_second_rename(folder, source, target):
        if source.startswith("_writing"):
            raise InterruptedError
        original_rename(folder, source, target)

    monkeypatch.setattr(Folder, "_rename", fail_on_second_rename)
    with pytest.raises(InterruptedError):
        write_csv(table(spark, "geocoded_history", [entry(2)]), path)
    assert collect_tuples(read_csv(spark, path, MAP_ENTRIES), "number") == [(1,)]


def test_weekly_log_reads_only_earlier_batches_of_requested_weeks(spark, tmp_path):
    def make_batch(batch_id):
        return spark.sql(
            f"SELECT {batch_id} AS batch, date_from_unix_date({batch_id // 2 * 7}) AS day"
        )

    log = WeekPartitionedLog(spark, tmp_path, make_batch(0).schema)
    for batch_id in (0, 1, 2, 2, 3):
        log.publish_once(make_batch(batch_id), batch_id, "day")
    result_df = log.read([1, 5], before=3)
    assert (
        collect_tuples(result_df, "batch") == [(2,)]
        and len(result_df.inputFiles()) == 1
    )


def test_drafts_are_hidden_and_old_versions_remain_readable(spark, tmp_path):
    store = VersionStore(spark, tmp_path)
    store.publish(spark.range(1))
    store.draft(spark.range(2))
    assert store.current().count() == 1
    store.publish(spark.range(3))
    store.publish_once(spark.range(4), 1)
    assert [store.read([version]).count() for version in store.numbers()] == [1, 3]


def test_line_ids_are_ordered_by_file_name_and_position_across_splits(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [f"line {number}" for number in range(900)]
    (tmp_path / "day-2.jsonl").write_text("\n".join(lines[200:]))
    (tmp_path / "day-1.jsonl").write_text("\n".join(lines[:200]))
    actual = [
        line
        for _, line in sorted(
            collect_tuples(read_lines(spark, tmp_path), "line_id", "line")
        )
    ]
    assert actual == lines


def test_read_dump_supports_one_json_array_per_file(spark, tmp_path):
    (tmp_path / "a.json").write_text('[\n{"YEAR": 1},\n{"YEAR": "é"}\n]')
    (tmp_path / "b.json").write_text('[{"YEAR": 2}, {"YE')
    payloads_df = read_dump(spark, tmp_path, arrays=True).select("payload")
    assert_same_rows(
        payloads_df, [('{"YEAR":1}',), ('{"YEAR":"é"}',), ('[{"YEAR": 2}, {"YE',)]
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    [file, *_] = materialize(spark.range(1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file


def test_scratch_scope_deletes_only_tables_written_inside_it(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope(spark):
        [scoped_df] = run_concurrently(spark, lambda: materialize(outer_df))
    assert not any(Folder(spark, file).exists() for file in scoped_df.inputFiles())
    assert outer_df.count() == 1
