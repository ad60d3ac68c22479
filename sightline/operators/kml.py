"""Parse and validate KML documents and extract their map entries."""

import math
from xml.etree import ElementTree

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.functions.hexgrid import point_to_cell
from sightline.functions.json_values import evaluate_once
from sightline.functions.text import extract_group, parse_decimal, strip
from sightline.functions.times import parse_iso_time
from sightline.operators.archives import extract_main_documents
from sightline.operators.markup import get_text_nodes
from sightline.operators.parsing import parse_column
from sightline.schemas import MAP_ENTRIES

CELL_RESOLUTION = 10

# The element path of each placemark field, and the pattern for the report number in the title.
_FIELD_PATHS = {
    "titles": ("description", "b"),
    "classes": ("description", "a"),
    "times": ("TimeStamp", "when"),
    "latitudes": ("LookAt", "latitude"),
    "longitudes": ("LookAt", "longitude"),
}
_TITLE_NUMBER_PATTERN = r"Report ([0-9]+):"

# A folder describes one sighting, so the time and position come from its first placemark only.
_FOLDER_LEVEL_FIELDS = ("times", "latitudes", "longitudes")

LIST_COLUMNS = tuple(_FIELD_PATHS)
# Ordered from most to least severe.
VERDICTS = ("malformed", "misaligned", "bad_title", "bad_coordinate", "ok")


def _texts(
    placemark: ElementTree.Element, parent_tag: str, child_tag: str
) -> list[str]:
    return get_text_nodes(
        [
            child
            for parent in placemark.findall(parent_tag)
            for child in parent.findall(child_tag)
        ]
    )


def _parse_placemarks(kml: str) -> list[tuple] | None:
    # Keep comments and processing instructions in the tree because they split text nodes.
    builder = ElementTree.TreeBuilder(insert_comments=True, insert_pis=True)
    try:
        root = ElementTree.fromstring(kml, ElementTree.XMLParser(target=builder))
    except ElementTree.ParseError:
        return None
    if "xmlns" in kml:
        for element in root.iter():
            if isinstance(element.tag, str):
                element.tag = element.tag.rpartition("}")[2]
    first_placemarks = {root, *(parent.find("Placemark") for parent in root.iter())}
    return [
        (
            placemark in first_placemarks,
            *(_texts(placemark, *path) for path in _FIELD_PATHS.values()),
        )
        for placemark in root.iter("Placemark")
    ]


def _with_placemarks(documents: DataFrame) -> DataFrame:
    """Replace ``kml`` with the parsed ``placemarks``, or null if the XML is malformed."""
    fields_ddl = ", ".join(f"{name}:array<string>" for name in _FIELD_PATHS)
    placemarks_type = f"array<struct<is_first:boolean, {fields_ddl}>>"
    return parse_column(
        documents, "kml", _parse_placemarks, "placemarks", placemarks_type
    )


def _extract_report_number(title: Column) -> Column:
    return extract_group(title, _TITLE_NUMBER_PATTERN).try_cast("bigint")


def _parse_degrees(text: Column) -> Column:
    return parse_decimal(strip(text))


def scan_placemarks(documents: DataFrame) -> DataFrame:
    """Return one row per placemark, so a missing field never misaligns other placemarks."""

    def get_first_value(name: str) -> Column:
        return F.get(f"placemark.{name}", 0)

    return (
        _with_placemarks(documents.select("document_id", "kml"))
        .select("document_id", F.posexplode("placemarks").alias("pos", "placemark"))
        .select(
            "document_id",
            "pos",
            _extract_report_number(get_first_value("titles")).alias("number"),
            strip(get_first_value("titles")).alias("title"),
            get_first_value("classes").alias("classification"),
            strip(get_first_value("times")).alias("time_text"),
            _parse_degrees(get_first_value("latitudes")).alias("latitude"),
            _parse_degrees(get_first_value("longitudes")).alias("longitude"),
        )
    )


def validate_lists(documents: DataFrame) -> DataFrame:
    """Validate each row's five array columns and add the result as ``verdict``."""

    def all_in_range(name: str, limit: int) -> Column:
        return F.forall(
            name,
            lambda text: F.coalesce(F.abs(_parse_degrees(text)) <= limit, F.lit(False)),
        )

    lengths = [F.size(name) for name in _FIELD_PATHS]
    verdict = (
        F.when(F.isnull("titles"), "malformed")
        .when(F.least(*lengths) != F.greatest(*lengths), "misaligned")
        .when(
            F.exists("titles", lambda title: F.isnull(_extract_report_number(title))),
            "bad_title",
        )
        .when(all_in_range("latitudes", 90) & all_in_range("longitudes", 180), "ok")
        .otherwise("bad_coordinate")
    )
    return documents.withColumn("verdict", evaluate_once(verdict))


def _validate_parsed(parsed_df: DataFrame) -> DataFrame:
    first_placemarks = "filter(placemarks, placemark -> placemark.is_first)"
    array_columns = {
        name: F.expr(
            f"flatten({first_placemarks if name in _FOLDER_LEVEL_FIELDS else 'placemarks'}.{name})"
        )
        for name in _FIELD_PATHS
    }
    return validate_lists(
        parsed_df.withColumns(array_columns | {"first_pos": F.lit(0)})
    )


def validate_documents(documents: DataFrame) -> DataFrame:
    """Replace ``kml`` with five array columns of field values and a validation ``verdict``.

    The arrays are zipped by position, so a document is ``ok`` only if none of these applies:
    ``malformed``, ``misaligned`` (array lengths differ), ``bad_title``, ``bad_coordinate``.
    """
    return _validate_parsed(_with_placemarks(documents)).drop("placemarks")


def validate_archives(archives: DataFrame, max_bytes: float = math.inf) -> DataFrame:
    """Run :func:`validate_documents` on each archive's main document.

    An archive can also be rejected as ``unreadable_archive`` or ``no_document``. Documents larger
    than ``max_bytes`` are skipped and marked ``oversized``.
    """
    validated_df = validate_documents(extract_main_documents(archives, max_bytes))
    verdict = F.coalesce("archive_problem", "verdict")
    return validated_df.withColumn("verdict", verdict).drop("archive_problem")


def get_list_lengths(validated_df: DataFrame) -> DataFrame:
    """Return the five array lengths and the verdict for each validated document."""
    lengths = [F.array_size(name).alias(name) for name in _FIELD_PATHS]
    return validated_df.select("document_id", *lengths, "verdict")


def get_rejected_documents(validated_df: DataFrame) -> DataFrame:
    """Return the documents that failed validation, each with its ``reject_reason``."""
    rejected_df = get_list_lengths(validated_df).where("verdict != 'ok'")
    return rejected_df.withColumnRenamed("verdict", "reject_reason")


def extract_map_entries(validated_df: DataFrame) -> DataFrame:
    """Explode valid documents into one row per map entry, with ``document_id`` and ``pos``."""
    return (
        validated_df.where("verdict = 'ok'")
        .select(
            "document_id",
            "downloaded_at",
            "first_pos",
            F.posexplode(F.arrays_zip(*_FIELD_PATHS)),
        )
        .select(
            "document_id",
            F.expr("first_pos + pos AS pos"),
            _extract_report_number(F.col("col.titles")).alias("number"),
            strip("col.titles").alias("title"),
            F.col("col.classes").alias("classification"),
            parse_iso_time(strip("col.times")).alias("timestamp"),
            _parse_degrees(F.col("col.latitudes")).alias("latitude"),
            _parse_degrees(F.col("col.longitudes")).alias("longitude"),
            "downloaded_at",
        )
        .withColumn("hexid", point_to_cell("latitude", "longitude", CELL_RESOLUTION))
        .withColumn("extraction_date", F.to_date("downloaded_at"))
        .drop("downloaded_at")
    )


def salvage_entries(documents: DataFrame) -> DataFrame:
    """Recover entries from placemarks in rejected documents that pass validation individually."""
    rejected_df = _validate_parsed(_with_placemarks(documents)).where("verdict != 'ok'")
    placemarks_df = rejected_df.select(
        "document_id",
        "downloaded_at",
        F.posexplode("placemarks").alias("place", "placemark"),
    ).select(
        F.struct("document_id", "place").alias("document_id"),
        "downloaded_at",
        F.array(F.col("placemark").withField("is_first", F.lit(True))).alias(
            "placemarks"
        ),
    )
    return extract_map_entries(_validate_parsed(placemarks_df)).selectExpr(
        "document_id.document_id", "document_id.place AS pos", *MAP_ENTRIES.names
    )
