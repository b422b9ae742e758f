"""The root directory for the tables that the jobs read and write."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from viatico.functions.times import as_utc
from viatico.schemas import (
    AGING_SCHEMA,
    COST_COLLECTIONS,
    PRICE_COLLECTION,
    STORED_DOCUMENTS_SCHEMA,
    WAREHOUSE_SCHEMA,
)
from viatico.storage.scratch import ScratchFolder
from viatico.storage.tables import Table


class Store:
    """The relational tables, document collections and warehouse under one root directory.

    If no path is given, uses a scratch directory that is deleted on application exit. Once loaded, a store can
    be used as the ``Sources`` of a refresh.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path or ScratchFolder(spark).path)

    def table(
        self, name: str, schema: StructType | None = None, file_format: str = "parquet"
    ) -> Table:
        return Table(self.spark, f"{self.path}/{name}", schema, file_format)

    @property
    def warehouse(self) -> Table:
        return self.table("datos_integrados", WAREHOUSE_SCHEMA)

    def warehouse_starting_from(self, path: str) -> Table:
        """Return the warehouse table, initializing it as a shallow clone of ``path`` if it does not exist."""
        table = self.warehouse
        if not table.exists():
            table.start_from(path)
        return table

    def run_dir(self, run_time: datetime) -> str:
        """Return the staging directory that the tasks of a run use to exchange intermediate results."""
        return f"{self.path}/runs/{as_utc(run_time):%Y%m%dT%H%M%S}"

    @property
    def documents(self) -> Table:
        """The documents table, partitioned by collection."""
        return Table(
            self.spark,
            f"{self.path}/documents",
            STORED_DOCUMENTS_SCHEMA,
            group_by="coleccion",
        )

    def collections(self, *names: str) -> DataFrame:
        """Return the documents in the given collections. A missing collection is treated as empty."""
        return self.documents.read().filter(col("coleccion").isin(*names))

    @property
    def ageing(self) -> DataFrame:
        """The aging table. Unlike a collection, it must exist."""
        return self.table("envejecimiento").read().select(AGING_SCHEMA.names)

    @property
    def cost_docs(self) -> DataFrame:
        return self.collections(*COST_COLLECTIONS).select("coleccion", "_id", "doc")

    @property
    def price_docs(self) -> DataFrame:
        return self.collections(PRICE_COLLECTION).select("coleccion", "_id", "doc")
