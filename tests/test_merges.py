"""Test the three history merges as operators and file-based jobs. Malformed lines are synthetic."""

import json
from datetime import date, datetime

from sightline.operators.merge import MAP_RULE, WEATHER_RULE
from sightline.plans.maps import merge_entries
from sightline.plans.reports import merge_report_lines, migrate_dump
from sightline.schemas import REPORTS
from sightline.sources.csv_files import read_csv, write_csv
from sightline.sources.data_folder import DataFolder
from sightline.sources.tables import load
from sightline.sources.versions import VersionStore
from tests.support import (
    CELL,
    DAY,
    NOON,
    assert_same_rows,
    entry,
    report,
    collect_tuples,
    table,
)

EARLIER = date(2023, 1, 1)
LATER = date(2024, 2, 1)


def test_map_merge_keeps_latest_entry_and_breaks_ties_by_incoming_then_max_value(spark):
    existing = [entry(n, title="stored") for n in (1, 2, 3, 4)] + [
        entry(5, extraction_date=None)
    ]
    incoming = [
        entry(2, title="late", extraction_date=EARLIER),
        *(entry(3, title=title) for title in ("a", "😀", "\uffff", "😀")),
        entry(4, title="newer", classification=None, extraction_date=LATER),
        entry(5, title="dated", extraction_date=EARLIER),
    ]
    merged_df = MAP_RULE.merge(
        *(table(spark, "geocoded_history", rows) for rows in (existing, incoming))
    )
    assert sorted(collect_tuples(merged_df, "number", "title", "classification")) == [
        *[(1, "stored", "Class A"), (2, "stored", "Class A"), (3, "😀", "Class A")],
        *[(4, "newer", None), (5, "dated", "Class A")],
    ]


def test_weather_merge_keeps_earliest_response_even_if_it_failed(spark):
    def cache_row(hexid, date_pulled, data):
        return {
            "hexid": hexid,
            "timestamp": NOON,
            "date_pulled": date_pulled,
            "data": data,
        }

    existing = [
        cache_row(CELL, DAY, None),
        cache_row(None, DAY, None),
        cache_row(None, DAY, "a"),
    ]
    incoming = [
        cache_row(CELL, DAY, "tie"),
        cache_row(CELL, LATER, "later"),
        cache_row(None, EARLIER, "first"),
    ]
    merged_df = WEATHER_RULE.merge(
        *(table(spark, "weather_cache", rows) for rows in (existing, incoming))
    )
    assert dict(collect_tuples(merged_df, "hexid", "data")) == {
        CELL: None,
        None: "first",
    }


def test_merge_is_idempotent_and_independent_of_partitioning(spark, rough_tables):
    existing_df, incoming_df = (
        load(spark, rough_tables, n) for n in ("geocoded_history", "geocoded_batches")
    )
    merged_df = MAP_RULE.merge(existing_df, incoming_df)
    assert_same_rows(
        MAP_RULE.merge(merged_df.repartition(7), incoming_df.repartition(3)),
        collect_tuples(merged_df),
    )


def test_report_merge_over_csv_and_json_lines_files(spark, tmp_path):
    def json_line(number, observed, pulled_at="2023-06-01T00:00:00"):
        return json.dumps(
            {
                "report_number": number,
                "observed": observed,
                "pulled_datetime": pulled_at,
            }
        )

    existing = [report(n, observed="stored\r\ntext") for n in (1, 2, 3, None, None)]
    history_csv = write_csv(
        table(spark, "report_history", existing), tmp_path / "history.csv"
    )
    (tmp_path / "lines").mkdir()
    day1_lines = [
        json_line("2", "z"),
        json_line(3, "untimed", None),
        "{cut",
        json_line("4", "z"),
    ]
    (tmp_path / "lines/day-1.jsonl").write_text(
        "\n".join([*day1_lines, json_line("4", "later line")])
    )
    (tmp_path / "lines/day-2.jsonl").write_text(
        f"{json_line('2', 'later file')}\n{json_line('x', '')}\n"
    )
    expected = {1: "stored\r\ntext", 2: "later file", 4: "later line"}
    expected |= {3: expected[1], None: expected[1]}

    for history_path in (history_csv, None):
        merged_df = merge_report_lines(
            spark, history_path, tmp_path / "lines", tmp_path / "out"
        )
        assert_same_rows(
            merged_df.select("report_number", "observed"), expected.items()
        )
    output = DataFolder(spark, tmp_path / "out")
    assert_same_rows(
        read_csv(spark, output.csv_path("report_history"), REPORTS),
        collect_tuples(merged_df),
    )
    rejected_df = (
        output.quarantine("scraped_lines").current().select("line", "reject_reason")
    )
    assert_same_rows(
        rejected_df, [("{cut", "malformed"), (json_line("x", ""), "bad_number")]
    )


def test_missing_history_is_treated_as_empty_and_first_batch_is_deduplicated(
    spark, tmp_path
):
    batch_csv = write_csv(
        table(spark, "geocoded_batches", [entry(1), entry(1)]), tmp_path / "new.csv"
    )
    merged_df = merge_entries(
        spark, tmp_path / "absent.csv", batch_csv, tmp_path / "out"
    )
    assert collect_tuples(merged_df) == [tuple(entry(1).values())]


def test_migrated_dump_can_be_used_as_history(spark, tmp_path):
    (tmp_path / "dump.json").write_text(
        '{"REPORT_NUMBER": "7", "YEAR": 1998}\n{"YEAR"\n'
    )
    (tmp_path / "new.jsonl").write_text('{"report_number": "8"}\n')
    migrate_dump(
        spark, tmp_path / "dump.json", tmp_path / "old.csv", datetime(2024, 3, 1)
    )
    merged_df = merge_report_lines(
        spark, tmp_path / "old.csv", tmp_path / "new.jsonl", tmp_path / "out"
    )
    assert_same_rows(
        merged_df.select("report_number", "year", "pulled_datetime"),
        [(7, "1998", datetime(2024, 3, 1)), (8, None, None)],
    )
    quarantined = collect_tuples(
        VersionStore(spark, tmp_path / "old.csv.quarantine").read(), "payload"
    )
    assert quarantined == [('{"YEAR"',)]
