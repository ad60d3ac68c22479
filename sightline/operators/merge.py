"""Deduplicate and upsert history tables, keeping one row per key and never deleting a key.

Every rule defines a total order, so merges are deterministic and idempotent regardless of how the
input is partitioned or batched.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.schemas import MAP_ENTRIES, REPORTS, WEATHER_CACHE, WEATHER_KEY


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order_by``. Null keys are treated as equal.

    Spark also applies the rank filter map-side, so at most one row per key and task is shuffled,
    even for hot keys.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


@dataclass(frozen=True)
class MergeRule:
    """Defines which row to keep per key. The whole row is kept, so its nulls overwrite old values.

    Rows are ranked by ``version`` (nulls last), then by source (existing or new), then by the
    ``arrival`` order of new rows. All three prefer the later row if ``keep_latest``, otherwise the
    earlier. Remaining ties are broken by the other columns, descending with nulls last.
    """

    columns: Sequence[str]
    keys: Sequence[str]
    version: str
    keep_latest: bool = True

    def order(
        self, *tiebreakers: str, content: Sequence[str] | None = None
    ) -> list[Column]:
        """Return the sort order that ranks the row to keep first."""
        sort_fn = F.desc if self.keep_latest else F.asc_nulls_last
        value_columns = [
            name
            for name in content or self.columns
            if name not in (*self.keys, self.version)
        ]
        return [
            *map(sort_fn, (self.version, *tiebreakers)),
            *map(F.desc, value_columns),
        ]

    def reduce(self, df: DataFrame, *content: str) -> DataFrame:
        """Deduplicate one table by key, selecting only the keys and ``content`` columns if given."""
        deduplicated_df = first_per_key(df, self.keys, self.order(content=content))
        return (
            deduplicated_df.select(*self.keys, *content) if content else deduplicated_df
        )

    def as_stored(self, df: DataFrame) -> DataFrame:
        """Tag rows as existing records for :meth:`settle`."""
        return df.selectExpr(*self.columns, "false AS is_new", "NULL AS arrival")

    def as_new(self, df: DataFrame, arrival: str | None = None) -> DataFrame:
        """Tag rows as new records for :meth:`settle`, sequenced by the ``arrival`` column."""
        return df.selectExpr(
            *self.columns, "true AS is_new", f"{arrival or 0} AS arrival"
        )

    def settle(self, candidates_df: DataFrame) -> DataFrame:
        """Deduplicate tagged rows by key, keeping the tags so the result can be merged again."""
        return first_per_key(candidates_df, self.keys, self.order("is_new", "arrival"))

    def merge(
        self, existing_df: DataFrame, new: DataFrame, arrival: str | None = None
    ) -> DataFrame:
        """Upsert ``new`` into ``existing_df``."""
        candidates_df = self.as_stored(existing_df).unionByName(
            self.as_new(new, arrival)
        )
        return self.settle(candidates_df).drop("is_new", "arrival")


REPORT_RULE = MergeRule(REPORTS.names, ["report_number"], "pulled_datetime")
MAP_RULE = MergeRule(MAP_ENTRIES.names, ["number"], "extraction_date")
WEATHER_RULE = MergeRule(
    WEATHER_CACHE.names, WEATHER_KEY, "date_pulled", keep_latest=False
)


def get_latest_reports(history: DataFrame, *columns: str) -> DataFrame:
    """Return ``number`` and the given columns from the latest scrape of each numbered report."""
    numbered_df = history.where("report_number IS NOT NULL")
    return REPORT_RULE.reduce(numbered_df, *columns).withColumnRenamed(
        "report_number", "number"
    )
