"""Dirty copies of the input tables, with nulls, duplicates and a hot key in a third of the rows."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

# Table name -> (unique ID column, other non-nullable columns, hot key columns).
_TABLE_SPECS = {
    "report_history": (None, ["pulled_datetime"], ["report_number"]),
    "scraped_lines": ("line_id", ["batch_date", "line"], ["line"]),
    "legacy_records": ("record_id", ["payload"], ["payload"]),
    "site_pages": ("fetch_id", ["host", "url", "fetched_at"], ["host", "url"]),
    "geocoded_history": (
        "number",
        ["title", "latitude", "longitude", "hexid"],
        ["latitude", "longitude", "hexid", "timestamp"],
    ),
    "geocoded_batches": (
        None,
        ["number", "title", "latitude", "longitude", "hexid", "extraction_date"],
        ["number"],
    ),
    "map_documents": ("document_id", ["downloaded_at", "kml"], ["kml"]),
    "map_archives": ("archive_id", ["downloaded_at", "content"], ["content"]),
    "weather_cache": (None, ["date_pulled"], ["hexid", "timestamp"]),
    "weather_responses": (
        "response_id",
        ["hexid", "timestamp", "called_at"],
        ["hexid", "timestamp"],
    ),
}
INPUT_TABLES = [*_TABLE_SPECS, "robots_files"]


def _inject_dirty_data(
    rows: list[dict], id_column, required_columns, hot_key_columns
) -> list[dict]:
    rng = random.Random(len(rows))
    hot_key = {name: rows[len(rows) // 2][name] for name in hot_key_columns}
    rows = rows + [rng.choice(rows) | hot_key for _ in range(len(rows) // 2)]
    for row in rows:
        # Don't inject nulls into listing pages, so that a crawl can still reach reports.
        if "report.html" in row.get("url", "report.html"):
            nullable_columns = [
                name for name in row if name not in (id_column, *required_columns)
            ]
            row.update({name: None for name in nullable_columns if rng.random() < 0.05})
    rows += [dict(row) for row in rng.choices(rows, k=len(rows) // 10)]
    if id_column:
        seen_ids = set()
        max_id = max(row[id_column] for row in rows)
        for row in rows:
            if row[id_column] in seen_ids:
                row[id_column] = max_id = max_id + 1
            seen_ids.add(row[id_column])
    rng.shuffle(rows)
    return rows


def write_dirty_copy(source_dir, target_dir) -> None:
    for name in INPUT_TABLES:
        data = pq.read_table(source_dir / f"{name}.parquet")
        if name in _TABLE_SPECS:
            data = pa.Table.from_pylist(
                _inject_dirty_data(data.to_pylist(), *_TABLE_SPECS[name]), data.schema
            )
        pq.write_table(data, target_dir / f"{name}.parquet")
