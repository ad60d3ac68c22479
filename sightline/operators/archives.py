"""Extract files from a table of KMZ archives."""

import io
import lzma
import zipfile
import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame

from sightline.operators.parsing import parse_column

MAIN_DOCUMENT = "doc.kml"

_CHUNK_BYTES = 1 << 20
# Errors raised by zipfile and its codecs on truncated, corrupt or encrypted content.
_ARCHIVE_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def _read_member(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo, extract: bool
) -> bytes | None:
    """Return the member's bytes if ``extract`` is set; otherwise only verify its checksum."""
    with archive.open(member) as stream:
        if extract:
            return stream.read()
        while stream.read(_CHUNK_BYTES):
            pass
    return None


def _with_members(
    archives: DataFrame, should_extract: Callable[[zipfile.ZipInfo], bool]
) -> DataFrame:
    def read_members(content: bytes) -> list[tuple] | None:
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                files = [
                    file
                    for file in archive.infolist()
                    if not file.filename.endswith("/")
                ]
                return [
                    (
                        f.filename,
                        f.file_size,
                        _read_member(archive, f, should_extract(f)),
                    )
                    for f in files
                ]
        except _ARCHIVE_READ_ERRORS:
            return None

    members_type = "array<struct<name:string, size:bigint, content:binary>>"
    return parse_column(archives, "content", read_members, "members", members_type)


def extract_archive_members(archives: DataFrame) -> DataFrame:
    """Return one row per member file, with text for KML files, and one per unreadable archive."""
    archive_contents = archives.select("archive_id", "content")
    return (
        _with_members(archive_contents, lambda file: file.filename.endswith(".kml"))
        .where("members IS NULL OR size(members) > 0")
        .selectExpr("archive_id", "posexplode_outer(members) AS (pos, file)")
        .selectExpr(
            "archive_id",
            "coalesce(pos, 0) AS pos",
            "file.name AS member",
            "file.size AS size_bytes",
            "try_validate_utf8(string(file.content)) AS kml",
            "pos IS NOT NULL AS readable",
        )
    )


def extract_main_documents(archives: DataFrame, max_bytes: float) -> DataFrame:
    """Return each archive's main document as ``(document_id, downloaded_at, kml, archive_problem)``.

    Documents larger than ``max_bytes`` are not loaded into memory and are flagged ``oversized``.
    """

    def should_extract(file: zipfile.ZipInfo) -> bool:
        return file.filename == MAIN_DOCUMENT and file.file_size <= max_bytes

    problem_sql = """CASE
        WHEN members IS NULL THEN 'unreadable_archive'
        WHEN main IS NULL THEN 'no_document'
        WHEN main.content IS NULL THEN 'oversized'
    END AS archive_problem"""
    main_document_sql = f"try_element_at(filter(members, file -> file.name = '{MAIN_DOCUMENT}'), -1) AS main"
    return (
        _with_members(archives, should_extract)
        .selectExpr("*", main_document_sql)
        .selectExpr(
            "archive_id AS document_id",
            "downloaded_at",
            "try_validate_utf8(string(main.content)) AS kml",
            problem_sql,
        )
    )
