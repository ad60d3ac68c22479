"""Estimate a DataFrame's input size from metadata alone."""

import math
from functools import lru_cache
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from sightline.sources.folders import hadoop_path

_ROW_COUNT_MAX_BYTES = 32 << 20


def _get_plan_leaves(df: DataFrame) -> list[JavaObject]:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(i) for i in range(leaves.size())]


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total stored size of the inputs of ``df``, treating unknown sizes as very large."""
    return sum(int(leaf.computeStats().sizeInBytes()) for leaf in _get_plan_leaves(df))


def is_auto_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


@lru_cache(256)
def _count_parquet_rows(
    spark: SparkSession, files: tuple[str, ...], stored_bytes: int
) -> int:
    """Sum the row counts in the Parquet footers.

    ``stored_bytes`` is part of the cache key so that rewritten files do not return a stale count.
    """
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    hadoop_conf = spark._jsc.hadoopConfiguration()
    footers = (
        reader.readFooter(hadoop_conf, hadoop_path(spark, file)) for file in files
    )
    row_groups = (footer.getBlocks() for footer in footers)
    return sum(
        groups.get(i).getRowCount()
        for groups in row_groups
        for i in range(groups.size())
    )


def estimate_input_rows(df: DataFrame) -> float:
    """Estimate the total input rows of ``df`` from the plan or the footers of small Parquet inputs.

    Returns infinity if the row count of any input cannot be determined this way.
    """

    def estimate_leaf_rows(leaf: JavaObject) -> float:
        if leaf.nodeName() != "LogicalRelation":
            return leaf.maxRows().get() if leaf.maxRows().isDefined() else math.inf
        relation = leaf.relation()
        if (
            relation.toString() != "parquet"
            or relation.sizeInBytes() > _ROW_COUNT_MAX_BYTES
        ):
            return math.inf
        files = tuple(unquote(file) for file in relation.inputFiles())
        return _count_parquet_rows(df.sparkSession, files, relation.sizeInBytes())

    return sum(map(estimate_leaf_rows, _get_plan_leaves(df)))
