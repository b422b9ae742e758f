"""Readers that load files into a delivery: a DataFrame with one row per file, numbered in delivery order."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    input_file_name,
    lit,
    monotonically_increasing_id,
    trim,
    when,
    xxhash64,
)

from viatico.functions.text import wrap_text
from viatico.operators.columns import union_by_name
from viatico.operators.ordered import with_row_number
from viatico.schemas import FLAG, INTEGER, TEXT, struct_of
from viatico.session import create_local_df
from viatico.storage.filesystem import HadoopPath
from viatico.storage.scratch import materialize

# Pairs of a target table or collection and the file, folder or glob pattern to load into it.
Manifest = Iterable[tuple[str, str]]

_LISTING_SCHEMA = struct_of(entry=INTEGER, target=TEXT, file_name=TEXT, is_found=FLAG)
_FILE_KEY = ["entry", "file_name"]


def read_csv_delivery(spark: SparkSession, manifest: Manifest) -> DataFrame:
    """Read the files for the relational tables into the ``csv_files`` dataset schema."""
    return _read_delivery(spark, manifest).withColumnRenamed("target", "tabla")


def read_json_delivery(spark: SparkSession, manifest: Manifest) -> DataFrame:
    """Read the files for the collections into the ``json_files`` dataset schema."""
    return _read_delivery(spark, manifest).withColumnRenamed("target", "coleccion")


def read_json_lines_delivery(spark: SparkSession, manifest: Manifest) -> DataFrame:
    """Read JSON Lines files into the ``json_files`` dataset schema, treating each line as a separate file.

    These files are splittable, so they may be of any size. Lines are numbered in scan order, which may differ
    from file name order.
    """
    lines_df = union_by_name(
        spark.read.text(str(pattern)).select(
            lit(target).alias("coleccion"), "_metadata.file_name", "value"
        )
        for target, pattern in manifest
    )
    return lines_df.filter(trim("value") != "").select(
        monotonically_increasing_id().alias("file_id"),
        "coleccion",
        "file_name",
        wrap_text("[", "value", "]").alias("file_text"),
    )


def stream_json_delivery(spark: SparkSession, manifest: Manifest) -> DataFrame:
    """Stream files from the manifest's folders as they arrive. ``file_id`` is a hash of the target and file path."""
    return union_by_name(
        spark.readStream.text(str(folder), wholetext=True).select(
            xxhash64(lit(target), "_metadata.file_path").alias("file_id"),
            lit(target).alias("coleccion"),
            col("_metadata.file_path").alias("file_name"),
            col("value").alias("file_text"),
        )
        for target, folder in manifest
    )


def _read_delivery(spark: SparkSession, manifest: Manifest) -> DataFrame:
    """Read files, numbered by manifest entry and then by name. An unmatched entry gets a null ``file_text``."""
    unmatched_entries = []
    listing_dfs = []
    content_dfs = []
    for entry_index, (target, pattern) in enumerate(manifest):
        if not HadoopPath(spark, pattern).matches_anything():
            unmatched_entries.append((entry_index, target, str(pattern), False))
            continue
        files_df = spark.read.load(str(pattern), "binaryFile")
        entry = lit(entry_index).alias("entry")
        listing_dfs.append(
            _list_file_names(files_df)
            .select(entry, lit(target), "value", lit(True))
            .toDF(*_LISTING_SCHEMA.names)
        )
        content_dfs.append(
            files_df.select(entry, input_file_name().alias("file_name"), "content")
        )

    listing_df = union_by_name(
        [create_local_df(spark, unmatched_entries, _LISTING_SCHEMA), *listing_dfs]
    )
    columns = ["file_id", "target", "file_name"]
    empty_text = when(col("is_found"), "").alias("file_text")
    if not content_dfs:
        return listing_df.withColumn("file_id", col("entry") + 1).select(
            *columns, empty_text
        )

    listing_df = _assign_file_ids(listing_df)
    contents_df = union_by_name(content_dfs)
    # The cast preserves the raw bytes, so downstream loads can reject files that are not valid UTF-8.
    file_text = col("content").cast("string").alias("file_text")
    # Spark skips zero-byte files. Finding them requires a second scan that reads only the file names.
    no_content_df = listing_df.join(
        contents_df.select(_FILE_KEY), _FILE_KEY, "left_anti"
    )
    return (
        contents_df.join(listing_df, _FILE_KEY)
        .select(*columns, file_text)
        .unionByName(no_content_df.select(*columns, empty_text))
    )


def _list_file_names(df: DataFrame) -> DataFrame:
    """List input files in a ``value`` column. Paths stay in the JVM; ``inputFiles()`` would fetch them one by one."""
    spark = df.sparkSession
    file_names = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(file_names, string_encoder).toDF(), spark
    )


def _assign_file_ids(listing_df: DataFrame) -> DataFrame:
    """Add ``file_id``. Each step is materialized to keep ids stable across task retries and provide join size stats."""
    sorted_df = materialize(
        listing_df.orderBy(_FILE_KEY).withColumn("place", monotonically_increasing_id())
    )
    return materialize(with_row_number(sorted_df, col("place"), [], "file_id"))
