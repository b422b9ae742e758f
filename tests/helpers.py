"""Helpers for building test inputs and comparing results."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viatico.schemas import DATASET_SCHEMAS


def create_df(
    spark: SparkSession, schema: str | StructType, records: Iterable
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    dicts = [
        record if isinstance(record, dict) else dict(zip(schema.names, record))
        for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(dicts, to_arrow_schema(schema)), schema
    )


def deliver(data_dir: Path, name: str, records: list[dict]) -> None:
    """Atomically add one Parquet file to the named dataset in ``data_dir``."""
    dataset_dir = Path(data_dir) / f"{name}.parquet"
    dataset_dir.mkdir(parents=True, exist_ok=True)
    temp_path = dataset_dir / f".{uuid.uuid4().hex}"
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(DATASET_SCHEMAS[name])), temp_path
    )
    temp_path.rename(dataset_dir / f"part{temp_path.name}.parquet")


def write_data_folder(data_dir: Path, **datasets: list[dict]) -> str:
    """Write the given datasets to ``data_dir`` and return its path. All other datasets are written empty."""
    for name in DATASET_SCHEMAS:
        deliver(data_dir, name, datasets.get(name, []))
    return str(data_dir)


def read_records(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the datasets in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in DATASET_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(query))


def collect_dicts(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    ordered: bool = False,
) -> None:
    """Assert that the rows match, ignoring order unless ``ordered``. Tolerates floating-point summation error."""
    actual = collect_tuples(actual) if isinstance(actual, DataFrame) else list(actual)
    expected = list(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    df: DataFrame, data_dir: str, query: str, ordered: bool = False
) -> None:
    """Assert that the column names, column types and rows match the result of a DuckDB query."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} instead of {_column_types(expected)}"
    assert_rows_equal(collect_tuples(actual), collect_tuples(expected), ordered)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After ``collect``, this is the final adaptive query execution (AQE) plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def run_checks_concurrently(request, check: Callable) -> Iterator[dict]:
    """Submit ``check`` for every selected test that uses the calling fixture, and yield the futures by test node.

    Query planning dominates on data this small, so several concurrent queries take little longer than one.
    """
    pool = ThreadPoolExecutor(6)
    cases = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    yield {case: pool.submit(check, **case.callspec.params) for case in cases}
    pool.shutdown(cancel_futures=True)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    non_float_key = repr([value for value in row if not isinstance(value, float)])
    return (
        non_float_key,
        [value is None for value in row],
        [round(value, 5) for value in row if isinstance(value, float)],
    )


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, (int, float)):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
