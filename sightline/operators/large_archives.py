"""Split and validate archives whose document is too large to parse in a single task."""

import io
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO
from xml.parsers import expat
from xml.sax.saxutils import quoteattr

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sightline.operators import kml
from sightline.operators.archives import MAIN_DOCUMENT
from sightline.sources.scratch import materialize, materialize_with_metrics

PIECE_BYTES_SETTING = "spark.sightline.kmlPieceBytes"


@dataclass
class _OpenElement:
    name: str
    attributes: dict[str, str]
    is_placemark: bool
    has_placemark: bool = False

    def reopened(self) -> str:
        """Return the markup that reopens this element in the next piece.

        If the element already had a placemark, an empty one is added. It contributes no values but
        prevents the next placemark from being treated as the element's first.
        """
        namespaces = (
            f" {k}={quoteattr(v)}"
            for k, v in self.attributes.items()
            if k[:5] == "xmlns"
        )
        return (
            f"<{self.name}{''.join(namespaces)}>{'<Placemark/>' * self.has_placemark}"
        )


def split_document(stream: BinaryIO, piece_bytes: int) -> Iterator[bytes | None]:
    """Split a document at placemark boundaries into smaller ones, preserving values and order.

    The input is streamed without building a tree. If it is malformed, the last piece is None.
    """
    parser, stack, pieces = expat.ParserCreate("utf-8"), [], []
    buffer, buffer_offset, prolog, header = bytearray(), 0, b"", b""

    def handle_start_element(name: str, attributes: dict[str, str]) -> None:
        nonlocal buffer_offset, prolog, header
        element = _OpenElement(name, attributes, name.rpartition(":")[2] == "Placemark")
        length = parser.CurrentByteIndex - buffer_offset
        if not stack:
            prolog = bytes(buffer[:length])
        elif element.is_placemark:
            if length >= piece_bytes and not any(
                ancestor.is_placemark for ancestor in stack
            ):
                closing_tags = "".join(
                    f"</{ancestor.name}>" for ancestor in reversed(stack)
                )
                pieces.append(header + buffer[:length] + closing_tags.encode())
                header = (
                    prolog + "".join(ancestor.reopened() for ancestor in stack).encode()
                )
                del buffer[:length]
                buffer_offset += length
            stack[-1].has_placemark = True
        stack.append(element)

    parser.StartElementHandler, parser.EndElementHandler = (
        handle_start_element,
        lambda _: stack.pop(),
    )
    try:
        while chunk := stream.read(piece_bytes):
            buffer.extend(chunk)
            parser.Parse(chunk)
            yield from pieces
            pieces.clear()
        parser.Parse(b"", True)
        yield from (*pieces, header + buffer)
    except expat.ExpatError:
        yield None


def _split_archives(archives: DataFrame, piece_bytes: int) -> DataFrame:
    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)
        ):
            archive = zipfile.ZipFile(io.BytesIO(row["content"][0].as_py()))
            with archive, archive.open(MAIN_DOCUMENT) as stream:
                for index, piece in enumerate(split_document(stream, piece_bytes)):
                    piece_columns = [pa.array([index]), pa.array([piece], pa.binary())]
                    yield pa.record_batch(
                        [*row.drop_columns("content").columns, *piece_columns],
                        column_names,
                    )

    zipped_df = archives.selectExpr(
        "archive_id AS document_id", "downloaded_at", "content"
    )
    schema = (
        StructType(zipped_df.schema.fields[:-1])
        .add("piece", "long")
        .add("kml", "binary")
    )
    column_names = schema.names
    pieces_df = zipped_df.mapInArrow(split_partition, schema)
    return pieces_df.withColumn("kml", F.expr("try_validate_utf8(string(kml))"))


def _realign_pieces(pieces_df: DataFrame) -> DataFrame:
    """Realign array values across pieces, returning one row per document-level position."""
    window = Window.partitionBy("document_id").orderBy("piece")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = F.struct(
        *(
            F.zeroifnull(F.sum(F.size(c)).over(window)).alias(c)
            for c in kml.LIST_COLUMNS
        )
    )
    offsets_df = pieces_df.select("document_id", "piece", offsets.alias("starts"))
    expr_template = "transform({0}, (value, n) -> ('{0}' AS list, starts.{0} + n AS pos, value AS value))"
    position_exprs = map(expr_template.format, kml.LIST_COLUMNS)
    return (
        pieces_df.join(offsets_df, ["document_id", "piece"])
        .selectExpr(
            "document_id",
            "downloaded_at",
            f"inline(concat({', '.join(position_exprs)}))",
        )
        .groupBy("document_id", "downloaded_at", F.expr("int(pos) AS first_pos"))
        .agg(
            *(
                F.expr(f"collect_list(if(list = '{c}', value, NULL)) AS {c}")
                for c in kml.LIST_COLUMNS
            )
        )
    )


def validate_large_archives(archives: DataFrame) -> DataFrame:
    """Run and materialize :func:`sightline.operators.kml.validate_archives` for any document size.

    A large document is split during decompression and its pieces are parsed in parallel. It is
    still accepted or rejected as a whole; if accepted, it has one row per entry.
    """
    spark = archives.sparkSession
    piece_bytes = int(spark.conf.get(PIECE_BYTES_SETTING, str(8 << 20)))
    is_oversized = F.col("verdict") == "oversized"
    validated_df, metrics = materialize_with_metrics(
        kml.validate_archives(archives, piece_bytes), large=F.count_if(is_oversized)
    )
    if not metrics["large"]:
        return validated_df

    oversized_ids = validated_df.where(is_oversized).selectExpr(
        "document_id AS archive_id"
    )
    pieces_df = _split_archives(
        archives.join(oversized_ids, "archive_id", "semi"), piece_bytes
    )
    repartitioned_df = pieces_df.repartition(
        spark.sparkContext.defaultParallelism, "document_id", "piece"
    )
    parsed_df = materialize(kml.validate_documents(repartitioned_df))
    entries_df = materialize(kml.validate_lists(_realign_pieces(parsed_df)))
    severity_rank = F.array_position(F.lit(list(kml.VERDICTS)), F.col("verdict"))
    rejected_df = materialize(
        entries_df.unionByName(parsed_df.where("verdict = 'malformed'").drop("piece"))
        .where("verdict != 'ok'")
        .groupBy("document_id", "downloaded_at")
        .agg(F.min_by("verdict", severity_rank).alias("verdict"))
    )
    return (
        validated_df.where(~is_oversized)
        .unionByName(
            entries_df.join(rejected_df.select("document_id"), "document_id", "anti")
        )
        .unionByName(rejected_df, allowMissingColumns=True)
    )
