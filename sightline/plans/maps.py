"""Jobs that ingest map entries into the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from sightline.operators import kml
from sightline.operators.large_archives import validate_large_archives
from sightline.operators.merge import MAP_RULE
from sightline.plans.parallel import run_concurrently
from sightline.schemas import MAP_ENTRIES
from sightline.sources.csv_files import write_csv
from sightline.sources.data_folder import DataFolder
from sightline.sources.http import Transport, http_download, is_http_url
from sightline.sources.map_files import (
    read_archives,
    read_documents,
    read_placemark_documents,
)
from sightline.sources.scratch import materialize
from sightline.sources.tables import read_table


def extract_entries(
    spark: SparkSession,
    documents_path: str,
    output_folder: str,
    by_placemark: bool = False,
) -> DataFrame:
    """Publish entries from valid KML documents as ``map_entries`` and quarantine invalid documents.

    The CSV export omits the lineage columns so that :func:`merge_entries` accepts it.
    With ``by_placemark``, files of any size are read in parallel and validated per placemark.
    """
    warehouse = DataFolder(spark, output_folder)
    reader = read_placemark_documents if by_placemark else read_documents
    validated = materialize(kml.validate_documents(reader(spark, documents_path)))
    entries, _ = run_concurrently(
        spark,
        lambda: warehouse.store("map_entries", kml.extract_map_entries(validated)),
        lambda: warehouse.quarantine("map_documents").publish(
            kml.get_rejected_documents(validated)
        ),
    )
    write_csv(entries.select(*MAP_ENTRIES.names), warehouse.csv_path("map_entries"))
    return entries


def ingest_archives(
    warehouse: DataFolder, archives_path: str, transport: Transport = http_download
) -> DataFrame:
    """Merge entries from valid archives into the map history and quarantine invalid archives.

    If ``archives_path`` is a URL, it is downloaded and ``OSError`` is raised if it is invalid.
    """
    spark = warehouse.spark
    validated = validate_large_archives(read_archives(spark, archives_path, transport))
    if is_http_url(archives_path) and (
        rejected := kml.get_rejected_documents(validated).first()
    ):
        raise OSError(
            f"the download of {archives_path} is unusable: {rejected.reject_reason}"
        )
    merged = MAP_RULE.merge(
        warehouse.current("geocoded_history"), kml.extract_map_entries(validated)
    )
    published, _ = run_concurrently(
        spark,
        lambda: warehouse.publish("geocoded_history", merged),
        lambda: warehouse.quarantine("map_archives").publish(
            kml.get_rejected_documents(validated)
        ),
    )
    return published


def merge_entries(
    spark: SparkSession, history_path: str | None, batch_path: str, output_folder: str
) -> DataFrame:
    """Upsert a table of extracted entries into the map history and publish it.

    Falls back to the output folder's history if there is no table at ``history_path``.
    """
    warehouse = DataFolder(spark, output_folder)
    history = warehouse.current("geocoded_history", history_path)
    merged = MAP_RULE.merge(history, read_table(spark, batch_path, MAP_ENTRIES))
    return warehouse.publish("geocoded_history", merged)
