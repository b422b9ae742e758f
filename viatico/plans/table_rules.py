"""Validation rules for the CSV files loaded into the two relational tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size, when
from pyspark.sql.types import StructType

from viatico.operators.columns import union_by_name
from viatico.schemas import AGING_SCHEMA, INTEGER, POPULATION_COSTS_SCHEMA
from viatico.sources.csv_files import explode_records, split_files, cast_records


@dataclass(frozen=True)
class TableRules:
    """Schema, primary key and column requirements for a table's input files."""

    name: str
    schema: StructType
    key: str
    requires_all_columns: bool

    @property
    def generates_keys(self) -> bool:
        """Whether missing keys are generated. Integer keys are; missing string keys stay null."""
        return self.schema[self.key].dataType == INTEGER

    def files_in(self, files: DataFrame) -> DataFrame:
        """Select the files that target this table and parse them with ``split_files``."""
        return split_files(files.filter(col("tabla") == self.name))

    def records_in(self, files: DataFrame) -> DataFrame:
        """Return the records in this table's files, cast to its schema with ``cast_records``."""
        return cast_records(explode_records(self.files_in(files)), self.schema)


AGEING_RULES = TableRules(
    "envejecimiento", AGING_SCHEMA, key="id_pais", requires_all_columns=True
)
POPULATION_RULES = TableRules(
    "poblacion_costos", POPULATION_COSTS_SCHEMA, key="_id", requires_all_columns=False
)
ALL_RULES = (AGEING_RULES, POPULATION_RULES)


def validate_files(records: DataFrame, rules: TableRules) -> DataFrame:
    """Return each file's load status. A repeated key is a duplicate even if its first file is rejected."""
    status = (
        when(col("problem") == "not_utf8", "not_utf8")
        .when(col("problem").isNotNull(), "unreadable")
        .when(lit(rules.requires_all_columns) & (size("absent") > 0), "missing_column")
        .when(col("n_repeats") > 0, "repeated_key")
        .otherwise("loaded")
    )
    # Count duplicates per file: +1 for every record with a key, -1 for every key first seen in that file.
    has_key = col(rules.key).isNotNull()
    record_counts = records.select(
        "file_id", "problem", "absent", "record_no", has_key.cast("int").alias("n")
    )
    first_seen = (
        records.filter(has_key)
        .groupBy(rules.key)
        .agg(F.min("file_id").alias("file_id"))
    )
    by_file = union_by_name(
        [record_counts, first_seen.select("file_id", lit(-1).alias("n"))]
    ).groupBy("file_id")
    totals = [count("record_no").alias("n"), F.sum("n").alias("n_repeats")]
    return by_file.agg(
        F.max("problem").alias("problem"), F.max("absent").alias("absent"), *totals
    ).select(
        "file_id",
        lit(rules.name).alias("tabla"),
        status.alias("status"),
        when(col("problem").isNull(), col("n")).alias("n_records"),
        when(status == "loaded", col("n")).otherwise(0).alias("n_loaded"),
        "problem",
        col("absent").alias("absent_columns"),
    )
