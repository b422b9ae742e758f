"""Materialize intermediate results in the shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import atexit
import itertools
import shutil
import tempfile
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from viatico.storage.filesystem import ManagedFolder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory (``spark.checkpoint.dir``). It may only be unset in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{_get_local_temp_dir()}"


@cache
def _get_local_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="viatico-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


class ScratchFolder:
    """A temporary directory on shared storage, deleted when its ``with`` block ends or the application exits."""

    def __init__(self, spark: SparkSession):
        self._folder = ManagedFolder(spark, get_checkpoint_dir(spark), "viatico")
        self._folder.remove_at_exit()
        self._numbers = itertools.count()
        self.path = str(self._folder)

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize the DataFrame as Parquet and read it back.

        Unlike ``checkpoint()``, Parquet supports column pruning and gives Spark accurate size statistics
        for choosing between a broadcast join and a shuffle join.
        """
        path = f"{self.path}/step-{next(self._numbers)}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame until the application exits. Use this for results that are returned lazily."""
    return ScratchFolder(df.sparkSession).save(df)
