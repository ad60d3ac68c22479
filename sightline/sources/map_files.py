"""Read downloaded KMZ archives and KML documents from a folder of files or a Parquet table.

A file's path is used as its ID, and its modification time as its download time.
"""

import codecs
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.functions.times import to_utc_ntz
from sightline.operators.parsing import parse_column
from sightline.schemas import TABLES
from sightline.sources.http import (
    Transport,
    fetch_urls,
    with_redirects,
    http_download,
    is_http_url,
)
from sightline.sources.json_files import add_line_metadata, with_line_ids
from sightline.sources.tables import is_parquet, read_table

_DECLARED_ENCODING = re.compile(rb"""<\?xml[^>]*?\sencoding\s*=\s*["']([\w.-]+)""")


def to_archive_records(files_df: DataFrame) -> DataFrame:
    """Map ``binaryFile`` source rows to ``(archive_id, downloaded_at, content)``."""
    downloaded_at = to_utc_ntz(F.col("modificationTime")).alias("downloaded_at")
    return files_df.select(F.col("path").alias("archive_id"), downloaded_at, "content")


def download_archives(
    urls_df: DataFrame, transport: Transport = http_download
) -> DataFrame:
    """Download each ``url``, following redirects. ``content`` is null for failed downloads."""
    return fetch_urls(urls_df, with_redirects(transport), binary=True).selectExpr(
        "url AS archive_id",
        "fetched_at AS downloaded_at",
        "if(status = 200, body, NULL) AS content",
    )


def read_archives(
    spark: SparkSession, path: str, transport: Transport = http_download
) -> DataFrame:
    """Read one ``(archive_id, downloaded_at, content)`` row per archive from a path or URL."""
    if is_http_url(path):
        return download_archives(
            spark.createDataFrame([(path,)], "url string"), transport
        )
    if is_parquet(path):
        return read_table(spark, path, TABLES["map_archives"])
    return to_archive_records(spark.read.format("binaryFile").load(str(path)))


def _decode_xml(content: bytes) -> str | None:
    encoding_match = _DECLARED_ENCODING.match(content)
    encoding = encoding_match[1].decode().lower() if encoding_match else "utf-8"
    if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        encoding = "utf-16"
    elif encoding.startswith("utf"):
        # If the declaration matched as ASCII bytes, the file cannot be UTF-16 or UTF-32.
        encoding = "utf-8"
    try:
        return content.decode(encoding)
    except (LookupError, UnicodeDecodeError):
        return None


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read KML documents as ``(document_id, downloaded_at, kml)`` rows.

    Files are decoded with their declared encoding (default UTF-8); ``kml`` is null if that fails.
    """
    if is_parquet(path):
        return read_table(spark, path, TABLES["map_documents"])
    files_df = read_archives(spark, path).withColumnRenamed("archive_id", "document_id")
    return parse_column(files_df, "content", _decode_xml, "kml", "string")


def read_placemark_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read KML like :func:`read_documents`, but return one document per placemark.

    Use this for KML files too large for one task. Files are split across tasks at the closing tags,
    and each placemark is accepted or rejected independently.
    """
    closing_tag = "</Placemark>"
    fragments_df = with_line_ids(
        add_line_metadata(spark.read.text(str(path), lineSep=closing_tag))
    )
    placemark = F.regexp_substr("line", F.lit(r"(?s)<Placemark[\s>].*"))
    return fragments_df.select(
        F.col("line_id").alias("document_id"),
        F.col("batch_date").cast("timestamp_ntz").alias("downloaded_at"),
        F.concat(placemark, F.lit(closing_tag)).alias("kml"),
    ).where("kml IS NOT NULL")
