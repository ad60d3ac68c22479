"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage, and gives the query planner
accurate size statistics.
"""

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sightline.session import session_settings
from sightline.sources.folders import get_file_system, hadoop_path

LOCAL_SCRATCH_VARIABLE = "SIGHTLINE_SCRATCH_DIR"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("written_in_scope")


def _default_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return os.environ.get(LOCAL_SCRATCH_VARIABLE) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )


def new_scratch_path(spark: SparkSession) -> str:
    """An unused path under ``spark.checkpoint.dir``.

    A local session without that setting uses ``$SIGHTLINE_SCRATCH_DIR``, or else its warehouse.
    """
    return f"{_default_scratch_root(spark).rstrip('/')}/sightline/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that :func:`materialize` wrote within the block.

    Tables written outside a scope are kept, since a returned DataFrame may still read them.
    """
    scratch_paths: list[str] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scratch_paths:
            get_file_system(spark, path).delete(hadoop_path(spark, path), True)


def materialize(frame: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Eagerly write ``frame`` to a scratch table and return a DataFrame that reads it back."""
    spark = frame.sparkSession
    path = new_scratch_path(spark)
    frame.write.parquet(path, partitionBy=partition_by)
    if (scratch_paths := _scoped_scratch_paths.get(None)) is not None:
        scratch_paths.append(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``frame`` and return it with the named aggregates, computed in the same pass."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(frame.observe(observation, *metric_exprs)), observation.get


def materialize_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``frame`` and return it with its row count."""
    materialized_df, metrics = materialize_with_metrics(frame, rows=F.count("*"))
    return materialized_df, metrics["rows"]


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete the intermediate scratch tables it wrote.

    Each step's shuffle files are removed once it is written, without waiting for garbage collection.
    """
    caller_context = copy_context()
    with scratch_scope(spark), session_settings(spark, {_SHUFFLE_CLEANUP: "true"}):
        return caller_context.run(materialize, build_fn())
