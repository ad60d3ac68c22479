"""Reference implementation of the map extraction, using the standard library's DOM parser."""

import io
import re
import zipfile
from datetime import UTC, datetime
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from pyspark.sql import functions as F

from sightline.functions.hexgrid import point_to_cell
from tests.support import collect_tuples, table


def parse_placemarks(kml: str) -> list[dict] | None:
    try:
        document = minidom.parseString(kml)
    except ExpatError:
        return None
    placemarks = []
    for placemark in document.getElementsByTagName("Placemark"):
        siblings = [
            node
            for node in placemark.parentNode.childNodes
            if node.nodeName == "Placemark"
        ]
        texts_by_tag = {
            tag: [
                text.data
                for element in placemark.getElementsByTagName(tag)
                for text in element.childNodes
            ]
            for tag in ("b", "a", "when", "latitude", "longitude")
        }
        placemarks.append(texts_by_tag | {"first": siblings[0] is placemark})
    return placemarks


def number_in(title: str | None) -> int | None:
    match = re.search(r"Report (\d+):", title or "")
    return match and int(match[1])


def decimal(text: str | None) -> float | None:
    return float(text) if re.fullmatch(r"\s*-?\d+(\.\d+)?\s*", text or "") else None


def _parse_utc(text: str) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(text.strip())
    except ValueError:
        return None
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def validate(kml: str) -> tuple[str, list]:
    placemarks = parse_placemarks(kml)
    if placemarks is None:
        return "malformed", []
    columns = [
        [
            text
            for placemark in placemarks
            if placemark["first"] or tag in "ab"
            for text in placemark[tag]
        ]
        for tag in ("b", "a", "when", "latitude", "longitude")
    ]
    if len(set(map(len, columns))) > 1:
        return "misaligned", columns
    if None in map(number_in, columns[0]):
        return "bad_title", columns
    return (
        "bad_coordinate" if None in map(decimal, columns[3] + columns[4]) else "ok"
    ), columns


def parse_entries(spark, documents: list[dict]) -> list[dict]:
    entries = [
        {
            "document_id": document["document_id"],
            "pos": pos,
            "number": number_in(title),
            "title": title.strip(),
            "classification": classification,
            "timestamp": _parse_utc(timestamp),
            "latitude": float(latitude),
            "longitude": float(longitude),
            "hexid": None,
            "extraction_date": document["downloaded_at"].date(),
        }
        for document in documents
        for status, columns in [validate(document["kml"])]
        if status == "ok"
        for pos, (title, classification, timestamp, latitude, longitude) in enumerate(
            zip(*columns)
        )
    ]
    cell_col = point_to_cell(F.col("latitude"), F.col("longitude"), 10)
    cells = collect_tuples(table(spark, "geocoded_history", entries).select(cell_col))
    return [row | {"hexid": hexid} for row, (hexid,) in zip(entries, cells)]


def read_zip_members(content: bytes) -> list[tuple[str, bytes]] | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None
    return [
        (name, archive.read(name))
        for name in archive.namelist()
        if not name.endswith("/")
    ]


def extract_documents(archives: list[dict]) -> list[dict]:
    return [
        archive | {"document_id": archive["archive_id"], "kml": content.decode()}
        for archive in archives
        for name, content in read_zip_members(archive["content"]) or ()
        if name == "doc.kml"
    ]
