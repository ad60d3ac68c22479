"""Queries that extract, validate, index and merge the map files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.analytics import cells, revisions
from sightline.operators import archives, kml
from sightline.operators.merge import MAP_RULE
from sightline.plans import maps
from sightline.queries.inputs import create_seeded_warehouse
from sightline.sources.map_files import read_archives
from sightline.sources.scratch import new_scratch_path
from sightline.sources.tables import load, table_path
from sightline.sources.versions import VersionStore


def archive_member_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the members of each downloaded archive and extract the KML documents."""
    return archives.extract_archive_members(
        read_archives(spark, table_path(sf_dir, "map_archives"))
    )


def kml_placemark_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each placemark independently so entries can be recovered from rejected documents."""
    return kml.scan_placemarks(load(spark, sf_dir, "map_documents"))


def check_map_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each document's list lengths match and report any rejection reason."""
    documents = load(spark, sf_dir, "map_documents").select("document_id", "kml")
    return kml.get_list_lengths(kml.validate_documents(documents))


def geocode_placemarks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the map entries from all valid documents and assign each an H3 cell."""
    return maps.extract_entries(
        spark, table_path(sf_dir, "map_documents"), new_scratch_path(spark)
    )


def salvage_map_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recover valid entries that were dropped because their whole document was rejected."""
    return kml.salvage_entries(load(spark, sf_dir, "map_documents"))


def ingest_map_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the downloaded archives into the map history and return the result."""
    return maps.ingest_archives(
        create_seeded_warehouse(spark, sf_dir), table_path(sf_dir, "map_archives")
    )


def merge_geocoded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the extracted batches into the map history, keeping each entry's latest extraction."""
    history_path = table_path(sf_dir, "geocoded_history")
    batch_path = table_path(sf_dir, "geocoded_batches")
    return maps.merge_entries(spark, history_path, batch_path, new_scratch_path(spark))


def snapshot_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the map history versions after three loads, interrupting and retrying the second."""
    batches = load(spark, sf_dir, "geocoded_batches")
    extraction_date = F.col("extraction_date")
    store = VersionStore(spark, new_scratch_path(spark), batches.schema)
    current = store.publish(load(spark, sf_dir, "geocoded_history"))
    current = store.publish(
        MAP_RULE.merge(current, batches.where(extraction_date <= "2024-01-10"))
    )
    second_load = batches.where(extraction_date.between("2024-01-11", "2024-01-20"))
    store.draft(MAP_RULE.merge(current, second_load))
    current = store.publish(MAP_RULE.merge(store.current(), second_load))
    store.publish(
        MAP_RULE.merge(current, batches.where(extraction_date > "2024-01-20"))
    )
    return revisions.describe_versions(store, "number")


def geocode_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find stored sightings whose coordinates or timestamp are changed by new entries."""
    table_names = ("geocoded_history", "geocoded_batches", "weather_cache")
    return revisions.find_moved_entries(
        *(load(spark, sf_dir, name) for name in table_names)
    )


def h3_index_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the H3 cell of every stored point at coarser and finer resolutions."""
    return cells.index_points(load(spark, sf_dir, "geocoded_history"), (5, 7, 9, 12))


def h3_cell_centers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the centre of every H3 cell in use, which is the location for its weather requests."""
    entries = load(spark, sf_dir, "geocoded_history")
    cache = load(spark, sf_dir, "weather_cache")
    return cells.summarize_cells(entries, cache)


def cell_density_pyramid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count sightings per H3 cell at three resolutions."""
    return cells.density_pyramid(load(spark, sf_dir, "geocoded_history"), (3, 5, 7))
