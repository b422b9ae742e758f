"""Reader for data folders, which hold one Parquet file or folder per dataset in ``schemas.DATASET_SCHEMAS``.

A store populated by the jobs can also be read as a data folder.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from viatico.operators.columns import select_required
from viatico.schemas import COST_COLLECTIONS, DATASET_SCHEMAS, PRICE_COLLECTION
from viatico.storage.filesystem import HadoopPath
from viatico.storage.store import Store
from viatico.storage.tables import read_table

_COLLECTIONS_BY_DATASET = {
    "cost_docs": COST_COLLECTIONS,
    "price_docs": (PRICE_COLLECTION,),
}

# Datasets of raw text that is much more expensive to parse than to read.
_RAW_TEXT_DATASETS = {
    "csv_files",
    "json_files",
    "cost_docs",
    "price_docs",
    "snapshot_records",
}


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores. Larger scans are returned unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


class DataFolder:
    """Read-only access to the datasets in one folder. Can be used as the ``Sources`` of a refresh."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._store = Store(spark, self.path)

    def path_of(self, name: str) -> str:
        """Return a dataset's path: the store table of that name if it exists, otherwise ``NAME.parquet``."""
        table = self._store.table(name)
        return table.path if table.exists() else f"{self.path}/{name}.parquet"

    def scan(self, name: str) -> DataFrame:
        """Read a dataset without repartitioning. Fails if the dataset or a required column is missing."""
        if name in _COLLECTIONS_BY_DATASET and self._store.documents.exists():
            # In a store, insertion order is by file and then by position within the file.
            df = self._store.collections(*_COLLECTIONS_BY_DATASET[name]).withColumn(
                "pos", struct("file_id", "pos")
            )
        else:
            df = read_table(self.spark, self.path_of(name))
        return select_required(df, DATASET_SCHEMAS[name].names)

    def read(self, name: str) -> DataFrame:
        """Read a dataset, repartitioning small raw-text datasets so that parsing uses all cores."""
        return (
            repartition_small_scan(self.scan(name))
            if name in _RAW_TEXT_DATASETS
            else self.scan(name)
        )

    def stream(self, name: str) -> DataFrame:
        """Stream a dataset's existing and new files using its declared schema."""
        path = f"{self.path}/{name}.parquet"
        # The streaming file source only accepts a single file through a glob pattern.
        pattern = (
            f"{self.path}/{{{name}.parquet}}"
            if HadoopPath(self.spark, path).is_file()
            else path
        )
        return self.spark.readStream.schema(DATASET_SCHEMAS[name]).parquet(pattern)

    @property
    def warehouse_path(self) -> str:
        return self.path_of("datos_integrados")

    @cached_property
    def warehouse(self) -> DataFrame:
        return self.read("datos_integrados")

    @cached_property
    def ageing(self) -> DataFrame:
        return self.read("envejecimiento")

    @cached_property
    def cost_docs(self) -> DataFrame:
        return self.read("cost_docs")

    @cached_property
    def price_docs(self) -> DataFrame:
        """The price documents, with a ``coleccion`` column added to match the cost documents."""
        return self.read("price_docs").withColumn("coleccion", lit(PRICE_COLLECTION))

    @property
    def documents(self) -> DataFrame:
        """The union of the documents from all collections."""
        return self.cost_docs.unionByName(self.price_docs)
