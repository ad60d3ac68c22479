"""Test edge cases in KML parsing and KMZ ingestion, using synthetic documents and archives."""

import io
import os
import re
import zipfile
from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from sightline.functions.times import parse_iso_time
from sightline.operators import archives, kml
from sightline.operators.large_archives import (
    PIECE_BYTES_SETTING,
    split_document,
    validate_large_archives,
)
from sightline.plans.maps import extract_entries, ingest_archives
from sightline.sources.data_folder import DataFolder
from sightline.sources.map_files import download_archives, read_placemark_documents
from tests.fake_network import FakeNetwork
from tests.support import CELL, NOON, assert_same_rows, collect_tuples, table


def make_placemark(
    title=" Report 7: Tracks ", when="2001-07-04T12:00:00Z", latitude="40.689167"
):
    return f"""<Placemark><description><b>{title}</b><a> Class A</a></description>
        <TimeStamp><when>{when}</when></TimeStamp><Point><latitude>1</latitude></Point>
        <LookAt><latitude>{latitude}</latitude><longitude>-74.044444</longitude></LookAt>
        </Placemark>"""


def make_kml(*folders):
    content = "".join(f"<Folder>{placemarks}</Folder>" for placemarks in folders)
    return f"<kml><Document>{content}</Document></kml>"


def make_zip(*members) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, data in members:
            archive.writestr(name, data)
    return buffer.getvalue()


def make_documents_df(spark, texts):
    rows = (
        {"document_id": n, "downloaded_at": NOON, "kml": text}
        for n, text in enumerate(texts)
    )
    return table(spark, "map_documents", rows)


def test_document_validation_verdicts(spark):
    prefixed = make_kml(make_placemark()).replace("<", "<k:").replace("<k:/", "</k:")
    verdicts = {
        make_kml(): "ok",
        make_placemark(): "ok",
        '<?xml version="1.0" encoding="UTF-16"?>'
        + make_kml(make_placemark(when="unknown")): "ok",
        prefixed.replace("<k:kml", '<k:kml xmlns:k="urn:k"'): "ok",
        make_kml(
            make_placemark("Report <![CDATA[8]]>: a &amp; b", latitude=" -90 ")
        ): "ok",
        make_kml(make_placemark())[:-3]: "malformed",
        "": "malformed",
        '<!DOCTYPE k [<!ENTITY x SYSTEM "file:///etc/hostname">]><k>&x;</k>': "malformed",
        make_kml(make_placemark() + make_placemark()): "misaligned",
        make_kml(make_placemark(when="")): "misaligned",
        make_kml(make_placemark("Report 7:<!-- split -->Tracks")): "misaligned",
        make_kml(make_placemark("Report: Tracks", latitude="x")): "bad_title",
        make_kml(make_placemark("Report 9223372036854775808: Tracks")): "bad_title",
        make_kml(make_placemark(), make_placemark(latitude="90.1")): "bad_coordinate",
        make_kml(make_placemark(latitude="NaN")): "bad_coordinate",
    }
    validated_df = kml.validate_documents(make_documents_df(spark, verdicts))
    actual = sorted(collect_tuples(validated_df, "document_id", "verdict"))
    assert actual == list(enumerate(verdicts.values()))
    assert_same_rows(
        kml.extract_map_entries(validated_df).select(
            "document_id", "number", "title", "timestamp"
        ),
        [
            *[(1, 7, "Report 7: Tracks", NOON), (2, 7, "Report 7: Tracks", None)],
            *[(3, 7, "Report 7: Tracks", NOON), (4, 8, "Report 8: a & b", NOON)],
        ],
    )


def test_missing_fields_do_not_misalign_the_next_placemark(spark):
    placemarks = make_placemark("", when="", latitude="1 N") + make_placemark(
        "Report 2: b", when=" soon "
    )
    scanned_df = kml.scan_placemarks(
        make_documents_df(spark, [make_kml(placemarks), "<kml>" + placemarks])
    )
    assert collect_tuples(scanned_df) == [
        (0, 0, None, None, " Class A", None, None, -74.044444),
        (0, 1, 2, "Report 2: b", " Class A", "soon", 40.689167, -74.044444),
    ]


def test_timestamps_are_converted_to_utc_regardless_of_session_time_zone(
    spark, configure
):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    expected = {
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        "2001-07-04T23:00:00-03:30": datetime(2001, 7, 5, 2, 30),
        "2001-07-04T12:00:00.25+0100": datetime(2001, 7, 4, 11, 0, 0, 250_000),
        "2001-07-04 12:00+02": datetime(2001, 7, 4, 10),
        "2001-07-04": datetime(2001, 7, 4),
        **dict.fromkeys(
            ["2001-02-30T12:00:00Z", "2001-07-04T12:00:00 EST", "now", "2001", "", None]
        ),
    }
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert (
        dict(collect_tuples(df.select("text", parse_iso_time(F.col("text")))))
        == expected
    )


def test_extract_archive_members(spark):
    valid_zip = make_zip(
        ("dir/", ""),
        ("a.KML", "x"),
        ("b.kml", b"\xff"),
        ("é/c.kml", "é"),
        ("d", "pixels"),
    )
    contents = [
        valid_zip,
        make_zip(),
        valid_zip[:-9],
        valid_zip.replace(b"pixels", b"pixelz"),
        b"",
    ]
    rows = ({"archive_id": n, "content": content} for n, content in enumerate(contents))
    assert collect_tuples(
        archives.extract_archive_members(table(spark, "map_archives", rows))
    ) == [
        *[(0, 0, "a.KML", 1, None, True), (0, 1, "b.kml", 1, None, True)],
        *[(0, 2, "é/c.kml", 2, "é", True), (0, 3, "d", 6, None, True)],
        *[(n, 0, None, None, None, False) for n in (2, 3, 4)],
    ]


def write_landing_files(folder, files: dict[str, bytes]) -> str:
    folder.mkdir()
    downloaded_at = datetime(2024, 2, 20, 1, tzinfo=UTC).timestamp()
    for name, content in files.items():
        (folder / name).write_bytes(content)
        os.utime(folder / name, (downloaded_at, downloaded_at))
    return str(folder)


def get_quarantine_reasons(quarantine) -> dict:
    rejected = collect_tuples(quarantine.read(), "document_id", "reject_reason")
    return {os.path.basename(path): reason for path, reason in rejected}


def test_ingest_from_a_folder_of_archives(spark, tmp_path, configure, recwarn):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    files = {
        "twice.kmz": make_zip(
            ("doc.kml", "cut"), ("doc.kml", make_kml(make_placemark()))
        ),
        "error.kmz": b"<html>busy</html>",
        "other.kmz": make_zip(("old/doc.kml", make_kml(make_placemark("Report 8: a")))),
        "half.kmz": make_zip(
            (
                "doc.kml",
                make_kml(make_placemark("Report 9: a"), make_placemark("untitled")),
            )
        ),
        "latin.kmz": make_zip(("doc.kml", "<é/>".encode("latin-1"))),
    }
    warehouse = DataFolder(spark, tmp_path / "data")
    folder = write_landing_files(tmp_path / "in", files)
    expected = [
        (
            7,
            "Report 7: Tracks",
            " Class A",
            NOON,
            40.689167,
            -74.044444,
            CELL,
            date(2024, 2, 20),
        )
    ]
    assert collect_tuples(ingest_archives(warehouse, folder)) == expected
    assert collect_tuples(ingest_archives(warehouse, folder)) == expected
    assert get_quarantine_reasons(warehouse.quarantine("map_archives")) == {
        "error.kmz": "unreadable_archive",
        "other.kmz": "no_document",
        "half.kmz": "bad_title",
        "latin.kmz": "malformed",
    }


def test_extraction_from_a_folder_of_documents(spark, tmp_path):
    files = {
        "good.kml": ("\ufeff" + make_kml(make_placemark())).encode(),
        "bad.kml": b"\xff",
    }
    entries_df = extract_entries(
        spark, write_landing_files(tmp_path / "in", files), tmp_path / "out"
    )
    assert collect_tuples(entries_df, "number", "hexid") == [(7, CELL)]
    assert list((tmp_path / "out/published/map_entries.csv").glob("*.csv"))
    quarantine = DataFolder(spark, tmp_path / "out").quarantine("map_documents")
    assert get_quarantine_reasons(quarantine) == {"bad.kml": "malformed"}


def test_large_file_is_partitioned_at_placemark_boundaries(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    placemarks = [make_placemark(f"Report {number}: é") for number in range(100)] + [
        make_placemark("untitled")
    ]
    folder = write_landing_files(
        tmp_path / "in", {"all.kml": make_kml(*placemarks).encode()}
    )
    assert read_placemark_documents(spark, folder).rdd.getNumPartitions() > 5
    entries_df = extract_entries(spark, folder, tmp_path / "out", by_placemark=True)
    assert sorted(collect_tuples(entries_df, "number", "hexid")) == [
        (number, CELL) for number in range(100)
    ]


def test_chunked_archive_parsing_matches_unchunked_parsing(spark, configure):
    placemarks = [
        make_placemark(f"Report {n}: é <!-- <Placemark> -->", latitude=f"{n}.5")
        for n in range(30)
    ]
    valid_kml = make_kml(*placemarks)
    timestamp_only = "<Placemark><TimeStamp><when>1</when></TimeStamp></Placemark>"
    prefixed = re.sub(r"<(/?)(?=\w)", r"<\1k:", valid_kml).replace(
        "<k:kml", '<k:kml xmlns:k="urn:k"'
    )
    texts = [
        *[
            valid_kml,
            prefixed,
            make_kml(make_placemark()),
            valid_kml[:-3],
            valid_kml + "<more/>",
        ],
        '<?xml version="1.0"?><!DOCTYPE kml [<!ENTITY x "é">]>'
        + valid_kml.replace("é", "&x;"),
        make_kml(make_placemark(when=""), *placemarks, timestamp_only),
        make_kml("".join(placemarks)),
        make_kml(
            *placemarks, make_placemark("untitled"), make_placemark(latitude="91")
        ),
        make_kml(make_placemark(latitude="91"), *placemarks),
    ]
    rows = (
        {"archive_id": n, "downloaded_at": NOON, "content": make_zip(("doc.kml", text))}
        for n, text in enumerate(texts)
    )
    archives_df = table(spark, "map_archives", rows)
    configure({PIECE_BYTES_SETTING: "500"})
    assert len(list(split_document(io.BytesIO(valid_kml.encode()), 500))) == 15
    chunked_df = validate_large_archives(archives_df)
    unchunked_df = kml.validate_archives(archives_df)
    assert_same_rows(
        kml.extract_map_entries(chunked_df),
        collect_tuples(kml.extract_map_entries(unchunked_df)),
    )
    verdicts = [
        set(collect_tuples(df, "document_id", "verdict"))
        for df in (chunked_df, unchunked_df)
    ]
    assert verdicts[0] == verdicts[1]
    assert {verdict for _, verdict in verdicts[0]} == set(kml.VERDICTS)


def test_documents_are_decoded_with_their_declared_encoding(spark, tmp_path):
    template = '<?xml version="1.0" encoding="{}"?>' + make_kml(
        make_placemark("Report 7: café")
    )
    encodings = ("ISO-8859-1", "windows-1252", "UTF-16")
    folder = write_landing_files(
        tmp_path / "in", {enc: template.format(enc).encode(enc) for enc in encodings}
    )
    titles = collect_tuples(extract_entries(spark, folder, tmp_path / "out"), "title")
    assert titles == [("Report 7: café",)] * 3


def test_archives_are_downloaded(spark, tmp_path):
    responses = {
        "/map": (301, b"/moved"),
        "/moved": (200, make_zip(("doc.kml", make_kml()))),
    }
    network = FakeNetwork(tmp_path, responses, default=None)
    urls_df = spark.createDataFrame(
        [("http://a.example/map",), ("http://a.example/x",)], "url string"
    )
    validated_df = kml.validate_archives(download_archives(urls_df, network.transport))
    assert sorted(collect_tuples(validated_df, "verdict")) == [
        ("ok",),
        ("unreadable_archive",),
    ]


def test_only_valid_placemarks_of_rejected_documents_are_salvaged(spark):
    placemarks = (
        make_placemark("untitled")
        + make_placemark("Report 2: b")
        + make_placemark("Report 3: c", when="")
    )
    documents_df = make_documents_df(
        spark, [make_kml(make_placemark()), make_kml(placemarks), "<kml>" + placemarks]
    )
    assert collect_tuples(
        kml.salvage_entries(documents_df), "document_id", "pos", "number", "hexid"
    ) == [(1, 1, 2, CELL)]
