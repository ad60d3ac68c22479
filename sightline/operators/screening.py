"""Split a table into valid and quarantined rows without dropping any."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.operators.checks import Check
from sightline.operators.merge import MergeRule
from sightline.operators.ordered import with_position
from sightline.operators.quality import failed_row_checks
from sightline.operators.skew import has_hot_keys

_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def flag_invalid_rows(
    df: DataFrame, checks: Sequence[Check], rule: MergeRule | None = None
) -> DataFrame:
    """Add ``reasons``, which lists the checks a row fails and is null for valid rows.

    With a ``rule``, passing rows are also deduplicated by key: all but the top-ranked one are
    flagged as ``superseded``.
    """
    flagged_df = df.withColumn("reasons", failed_row_checks(checks))
    if rule is None:
        return flagged_df
    valid_first_order = [F.asc_nulls_first("reasons"), *rule.order()]
    ranked_df = with_position(
        flagged_df, rule.keys, valid_first_order, split=has_hot_keys(df, rule.keys)
    )
    reasons = F.expr("coalesce(reasons, if(position > 1, 'superseded', NULL))")
    return ranked_df.withColumn("reasons", reasons).drop("position")


def kept(screened: DataFrame) -> DataFrame:
    return screened.where("reasons IS NULL").drop("reasons")


def build_quarantine_rows(screened: DataFrame, table_name: str) -> DataFrame:
    """Return the flagged rows as ``(table_name, reasons, record)``, with ``record`` as JSON."""
    record = F.to_json(
        F.struct(*screened.drop("reasons").columns), _LOSSLESS_JSON_OPTIONS
    )
    return screened.where("reasons IS NOT NULL").select(
        F.lit(table_name).alias("table_name"), "reasons", record.alias("record")
    )
