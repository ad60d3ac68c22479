"""Arrival order, batch sizes, restarts and replayed batches do not change a stream's result."""

import json
import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sightline.operators.merge import MAP_RULE
from sightline.sources.csv_files import write_csv
from sightline.sources.data_folder import DataFolder
from sightline.sources.tables import table_path
from sightline.streaming import feeds, matching, monitors, upserts
from sightline.streaming.runner import Streams
from tests.support import (
    DAY,
    NOON,
    arrow_table,
    assert_same_rows,
    entry,
    read_rows,
    collect_tuples,
    table,
    write_table,
)
from tests.test_map_files import make_kml, make_placemark, make_zip

JOBS = {
    upserts.follow_report_lines: ["scraped_lines"],
    upserts.follow_archives: ["map_archives"],
    upserts.follow_weather_calls: ["weather_responses"],
    feeds.feed_page_records: ["site_pages"],
    feeds.feed_weather_requests: ["geocoded_batches"],
    feeds.feed_sightings: ["geocoded_batches"],
    matching.feed_matches: ["scraped_lines", "geocoded_batches"],
    monitors.watch_scrape_quality: ["scraped_lines"],
    monitors.watch_crawl_sessions: ["site_pages"],
    monitors.watch_quota: ["weather_responses"],
}


def delete_last_commit(data_folder: Path) -> None:
    """Leaves the checkpoint as a stop between writing a batch and recording it would."""
    [commits] = data_folder.glob("streams/*/checkpoint/commits")
    last = max(int(file.name) for file in commits.glob("[0-9]*"))
    for file in [*commits.glob(f"{last}*"), *commits.glob(f".{last}.*")]:
        file.unlink()


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_shuffled_batches_with_a_stop_give_the_same_rows(
    spark, rough_tables, tmp_path, job, configure
):
    configure({"spark.sql.shuffle.partitions": "3"})

    def run(data_folder, input_folder):
        streams = Streams(
            DataFolder(spark, data_folder, rough_tables), files_per_batch=1
        )
        return job(streams, *(table_path(input_folder, name) for name in JOBS[job]))

    def land(part):
        for name in JOBS[job]:
            rows = read_rows(rough_tables, name)
            random.Random(0).shuffle(rows)
            folder = Path(table_path(tmp_path, name))
            folder.mkdir(exist_ok=True)
            pq.write_table(arrow_table(name, rows[part::3]), folder / f"{part}.parquet")
            # Each file is dated years before the one that landed ahead of it.
            os.utime(folder / f"{part}.parquet", (1e9 - part * 1e8,) * 2)

    land(0)
    run(tmp_path / "pieces", tmp_path)
    delete_last_commit(tmp_path / "pieces")
    land(1)
    land(2)
    at_once = collect_tuples(run(tmp_path / "whole", rough_tables))
    assert at_once
    assert_same_rows(run(tmp_path / "pieces", tmp_path), at_once)


@pytest.fixture
def streams(spark, tmp_path):
    return Streams(DataFolder(spark, tmp_path / "data"))


def test_json_lines_files_win_ties_by_name_not_by_arrival(streams, tmp_path):
    (tmp_path / "in").mkdir()
    for name in ("day-2", "day-1"):
        line = json.dumps({"report_number": "1", "observed": name})
        (tmp_path / "in" / name).write_text(f"{line}\nfeed closed\n")
        history = upserts.follow_report_lines(streams, tmp_path / "in")
        assert collect_tuples(history, "report_number", "observed") == [(1, "day-2")]
    assert streams.warehouse.quarantine("streamed_lines").read().count() == 2


def test_archive_files_are_picked_up(streams, tmp_path):
    (tmp_path / "in").mkdir()
    assert upserts.follow_archives(streams, tmp_path / "in").count() == 0
    (tmp_path / "in/a.kmz").write_bytes(
        make_zip(("doc.kml", make_kml(make_placemark())))
    )
    assert collect_tuples(
        upserts.follow_archives(streams, tmp_path / "in"), "number"
    ) == [(7,)]


def test_a_running_stream_takes_in_files_as_they_land(spark, streams, tmp_path):
    warehouse = streams.warehouse
    (tmp_path / "in").mkdir()
    running = Streams(warehouse, every="200 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(monitors.watch_scrape_quality, running, tmp_path / "in")
        try:
            for version in range(2):
                (tmp_path / "file").write_text("{}\n")
                (tmp_path / "file").rename(tmp_path / "in" / str(version))
                deadline = time.monotonic() + 120
                while version not in warehouse.versions("scrape_quality").numbers():
                    assert time.monotonic() < deadline and not job.done()
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_tuples(
        warehouse.current("scrape_quality").selectExpr("sum(line_count)")
    ) == [(2,)]


def test_raw_lines_are_matched_with_csv_entries(spark, streams, tmp_path):
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines/a").write_text('{"report_number": "1"}\n' * 2)
    os.utime(tmp_path / "lines/a", ((DAY.toordinal() - 719_163) * 86_400,) * 2)
    entries = [
        entry(1, extraction_date=DAY + timedelta(days)) for days in (-8, -7, 7, 7, 8)
    ]
    folder = write_csv(table(spark, "geocoded_batches", entries), tmp_path / "entries")
    pairs = matching.feed_matches(streams, tmp_path / "lines", folder)
    gaps = [(day - DAY).days for (day,) in collect_tuples(pairs, "extraction_date")]
    assert sorted(gaps) == [-7, -7, 7, 7]


def test_upserts_are_readable_before_they_are_folded(spark, streams):
    history = upserts.UpsertTable(streams, "geocoded_history", MAP_RULE, fold_after=2)
    for batch in range(3):
        history.upsert(table(spark, "geocoded_history", [entry(batch)]), batch)
    assert history.read().count() == 3
    assert streams.warehouse.current("geocoded_history").count() == 2


def test_a_pause_of_exactly_ten_minutes_does_not_end_a_session(streams, tmp_path):
    pauses = [
        timedelta(0),
        timedelta(minutes=10),
        timedelta(minutes=20, microseconds=1),
    ]
    path = write_table(
        tmp_path, "site_pages", ({"host": "a", "fetched_at": NOON + p} for p in pauses)
    )
    assert sorted(
        collect_tuples(monitors.watch_crawl_sessions(streams, path), "fetches")
    ) == [(1,), (2,)]
