"""Line-based reader for CSV files of any size, with the same parsing rules as ``csv_files``."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    dense_rank,
    first,
    is_valid_utf8,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    size,
    sort_array,
    struct,
    when,
)

from viatico.sources.csv_files import (
    parse_header,
    validate_header,
    is_complete_record,
    split_record,
)
from viatico.storage.scratch import ScratchFolder


def read_csv(
    spark: SparkSession, paths: list[str], quoted_line_breaks: bool = True
) -> DataFrame:
    """Read CSV files into the ``csv_files.explode_records`` schema plus ``file_name``, numbering files by name.

    ``problem`` is set on the offending record. Disable ``quoted_line_breaks`` if there are no multiline values:
    each file can then be split across tasks from the start, and any multiline value is reported as a problem.
    """
    scratch = ScratchFolder(spark)
    lines_df = spark.read.text(paths, lineSep="\n").select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
        col("value").alias("record"),
    )
    merged_df = _merge_multiline_records(lines_df) if quoted_line_breaks else lines_df
    record = col("record")
    # These ids are consecutive within a block. Materialize them so that they cannot change on recomputation.
    records_df = scratch.save(
        merged_df.filter(~record.isin("", "\r")).withColumn(
            "line", monotonically_increasing_id()
        )
    )
    records_df = records_df.withColumn(
        "record",
        when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(record),
    )

    file_window = Window.partitionBy("file_name").orderBy("block")
    blocks_df = records_df.groupBy("file_name", "block").agg(
        count("*").alias("n"),
        F.min("line").alias("first_line"),
        min_by("record", "line").alias("first"),
    )
    blocks_df = blocks_df.select(
        *("file_name", "block"),
        dense_rank().over(Window.orderBy("file_name")).cast("bigint").alias("file_id"),
        parse_header(first("first").over(file_window)).alias("header"),
        (F.sum("n").over(file_window) - col("n") - col("first_line")).alias("shift"),
    )
    problem = (
        when(~is_valid_utf8(record), "not_utf8")
        .when(~is_complete_record(record), "unclosed_quote")
        .when(size("fields") > size("header"), "overlong_record")
        .when(col("record_no").isNull(), validate_header(col("header")))
    )
    numbered_df = records_df.join(
        scratch.save(blocks_df), ["file_name", "block"]
    ).withColumns(
        {
            "record_no": nullif(col("line") + col("shift"), lit(0)),
            "fields": split_record(record),
        }
    )
    fields = when(col("record_no").isNotNull(), col("fields")).alias("fields")
    return numbered_df.select(
        "file_id", "file_name", problem.alias("problem"), "header", "record_no", fields
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge lines into records. As with any multiline CSV reader, each file is processed by a single task.

    Whether a line ends inside quotes depends on whether it starts inside quotes. Most lines preserve or toggle that
    state, while a few reset it regardless of how they start. The state is the parity of toggles since the last reset.
    """
    line_text = col("record")
    file_window = Window.partitionBy("file_name").orderBy("block", "line")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    opens_quote = ~is_complete_record(line_text)
    stays_quoted = ~is_complete_record(concat(lit('"'), line_text))
    flagged_df = lines_df.withColumns(
        {"opens": opens_quote, "settles": opens_quote == stays_quoted}
    )
    toggle_counts_df = flagged_df.withColumn(
        "flips", count_if("opens").over(preceding_window)
    )
    toggles_at_reset = coalesce(
        F.max(when(col("settles"), col("flips"))).over(preceding_window), lit(0)
    )
    boundaries_df = toggle_counts_df.withColumn(
        "starts", (col("flips") - toggles_at_reset) % 2 == 0
    )
    numbered_df = boundaries_df.withColumn(
        "number",
        count_if("starts").over(file_window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    sorted_lines = sort_array(collect_list(struct("block", "line", "record")))["record"]
    records_df = numbered_df.groupBy("file_name", "number").agg(
        array_join(sorted_lines, "\n").alias("record")
    )
    return records_df.sortWithinPartitions("file_name", "number").select(
        "file_name", lit(0).alias("block"), "record"
    )
