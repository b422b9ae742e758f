"""SparkSession defaults and utilities."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache, wraps
from threading import RLock
from typing import TypeVar

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

_VIEW_LOCK = RLock()

# These settings only affect performance or display; results do not depend on them.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Jobs and streams run the same plans repeatedly; the next two settings let them reuse the compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("viatico").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count before AQE coalescing, a proxy for the cluster's expected data volume."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def built_once(build: Callable[..., T]) -> Callable[..., T]:
    """Memoize a function that builds column expressions from hashable arguments, per SparkContext.

    Each operator in an expression costs several JVM calls, and jobs and streams reuse the same expressions.
    """
    cached_build = lru_cache(maxsize=64)(lambda _context, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that Spark knows its size and needs no Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def temporary_view(rows: DataFrame, name: str) -> Iterator[None]:
    """Register ``rows`` as a temp view within the context, restoring any previous view of that name on exit."""
    catalog = rows.sparkSession.catalog
    with _VIEW_LOCK:
        view_exists = catalog.tableExists(name) and catalog.getTable(name).isTemporary
        previous_df = rows.sparkSession.table(name) if view_exists else None
        rows.createOrReplaceTempView(name)
        try:
            yield
        finally:
            if view_exists:
                previous_df.createOrReplaceTempView(name)
            else:
                catalog.dropTempView(name)


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Submit independent steps to the cluster concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


@contextmanager
def alongside(spark: SparkSession, step: Callable[[], object]) -> Iterator[None]:
    """Run ``step`` in a background thread and wait for it on exit. Its result is discarded."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(step))
        yield
        future.result()
