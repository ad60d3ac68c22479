"""A hash-partitioned copy of a table, so key lookups for small batches can use partition pruning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.operators.skew import lookup_join
from sightline.sources.scratch import materialize
from sightline.sources.sizes import estimate_input_bytes

_BUCKET_BYTES = 64 << 20
_FEWEST_BUCKETS, _MOST_BUCKETS = 16, 1 << 16


class KeyIndex:
    """A table with one row per key, materialized as a scratch table partitioned by key hash."""

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        num_buckets = min(
            max(estimate_input_bytes(df) // _BUCKET_BYTES, _FEWEST_BUCKETS),
            _MOST_BUCKETS,
        )
        self._keys = list(keys)
        self._bucket = F.pmod(F.xxhash64(*keys), num_buckets)
        bucketed_df = df.withColumn("bucket", self._bucket).repartition("bucket")
        self._stored = materialize(bucketed_df, partition_by="bucket")

    def rows_for(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows matching the keys in ``batch_df``, reading only their partitions."""
        keys_df = batch_df.select(*self._keys).distinct()
        [bucket_ids] = batch_df.select(F.collect_set(self._bucket)).first()
        pruned_df = self._stored.where(F.col("bucket").isin(bucket_ids))
        return lookup_join(pruned_df.drop("bucket"), keys_df, self._keys, "semi")
