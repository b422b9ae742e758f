"""Utilities for limiting the disk and memory usage of multi-stage corpus jobs."""

import pickle
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from viatico.session import get_shuffle_partitions
from viatico.storage.scratch import ScratchFolder

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Approximate size of the text batches sent to Python workers. Spark's default is eight times larger.
BATCH_BYTES = 8 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES`` for the rest of the session, unless a limit is already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(BATCH_BYTES * 15 // 16))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action, unless the option is explicitly configured."""
    is_unset = spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
    if is_unset:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


class CheckpointStore(ScratchFolder):
    """Scratch storage for jobs with several large shuffles. Saving a checkpoint releases its shuffle files."""

    def save(self, df: DataFrame) -> DataFrame:
        with _shuffle_cleanup_enabled(df.sparkSession):
            return super().save(df)

    def save_bucketed(self, df: DataFrame, bucket_column: str) -> DataFrame:
        """Save a DataFrame bucketed by a column, so that grouping or joining on it needs no further shuffle."""
        spark = df.sparkSession
        table_name = f"viatico_{uuid.uuid4().hex}"
        writer = df.write.bucketBy(get_shuffle_partitions(spark), bucket_column).option(
            "path", f"{self.path}/{table_name}"
        )
        with _shuffle_cleanup_enabled(spark):
            writer.saveAsTable(table_name, "parquet")
        # Bucketing requires a catalog table. After the drop, the plan keeps the bucket spec and the files remain.
        bucketed_df = spark.table(table_name)
        spark.sql(f"DROP TABLE {table_name}")
        return bucketed_df


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size, using cloudpickle to include its class definitions."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)
