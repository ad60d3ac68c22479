"""Strict JSON parsing inside the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, MapType, StringType, StructType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so that it is evaluated only once per row.

    The optimizer inlines a plain expression into every filter that references it, but does not
    inline generator output.
    """
    return F.explode(F.array(value))


def parse_json_object(text: Column | str, schema: DataType) -> Column:
    """Parse ``text`` with a struct or map ``schema``; null unless it is exactly one JSON object.

    ``from_json`` ignores trailing content after the first value, so the text is parsed inside an
    envelope that must contain nothing else. The envelope's two keys are derived from a hash of the
    text, so the input cannot spoof them. Non-string values in string fields become compact JSON.
    """
    envelope_schema = (
        StructType()
        .add("sealed", MapType(StringType(), schema))
        .add("corrupt", StringType())
    )
    text_hash = F.xxhash64(text).cast("string")
    keys = [text_hash, F.concat(text_hash, F.lit(" end"))]
    wrapped = F.concat(
        F.lit('{"sealed":{"'),
        keys[0],
        F.lit('":'),
        text,
        F.lit(',"'),
        keys[1],
        F.lit('":null}}'),
    )

    def unwrap(parsed: Column) -> Column:
        is_valid = F.isnull(parsed["corrupt"]) & (
            F.map_keys(parsed["sealed"]) == F.array(*keys)
        )
        return F.when(is_valid, F.get(F.map_values(parsed["sealed"]), 0))

    return F.get(
        F.transform(
            F.array(F.from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS)), unwrap
        ),
        0,
    )


def parse_json_integer(value: Column) -> Column:
    """Cast an integer or ASCII digit string variant to bigint; null otherwise or on overflow."""
    text = value.cast("string")
    variant_type = F.schema_of_variant(value)
    is_integer = (variant_type == "BIGINT") | (
        (variant_type == "STRING") & text.rlike(r"\A[0-9]+\z")
    )
    return F.when(is_integer, text).try_cast("bigint")
