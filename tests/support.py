"""Shared test helpers for building source data, running reference SQL and comparing tables."""

import os
from collections.abc import Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlens.operators.skew import BLOCK_ROWS_SETTING
from wardlens.plans.catalog import QUERIES
from wardlens.plans.plain_sql import load_sql_queries
from wardlens.sources.schemas import ALL_SCHEMAS, SCHEMAS

START = datetime(2207, 3, 7, 20, 0)

# Treat any key with more than a few rows as a hot key, so that small inputs exercise the skew-handling code paths.
SMALL_BLOCK_CONF = {BLOCK_ROWS_SETTING: "4"}


def get_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def hour(hours: float | None) -> datetime | None:
    """Return a timestamp offset from ``START``, the evening before DST begins in the test time zone."""
    return None if hours is None else START + timedelta(hours=hours)


def make_source_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named source schema. Columns omitted from a row are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(ALL_SCHEMAS[name]))
    )


def make_source_df(
    spark: SparkSession, name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        make_source_table(name, rows), StructType.fromDDL(ALL_SCHEMAS[name])
    )


def write_sources(folder: Path, rows_by_table: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all source tables to ``folder`` and return its path. Tables are empty unless rows are provided."""
    folder.mkdir(exist_ok=True)
    for name in ALL_SCHEMAS:
        pq.write_table(
            make_source_table(name, rows_by_table.get(name, ())),
            folder / f"{name}.parquet",
        )
    return str(folder)


def run_sql(statement: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


@cache
def expected(name: str, folder: str) -> pa.Table:
    """Return the result of the named reference SQL query on the tables in ``folder``."""
    return run_sql(load_sql_queries()[name], folder)


def run_queries(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> dict[str, Future[pa.Table]]:
    """Run queries concurrently, which is much faster on small data. Errors are raised by ``Future.result()``."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, folder).toArrow(), QUERIES[name]
            )
            for name in names
        }


def count_written_rows(folder: Path) -> int:
    """Count the rows in all Parquet files under ``folder``, including superseded files."""
    return sum(pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet"))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table,
    reference: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order. ``tolerance`` allows for float summation order."""
    actual, reference = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, reference)
    )
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(reference.column_names, reference.schema.types)
    )
    assert actual.num_rows == reference.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda f: pa.types.is_floating(f.type))
    ]
    for name, actual_col, reference_col in zip(
        actual.column_names,
        actual.sort_by(sort_keys).columns,
        reference.sort_by(sort_keys).columns,
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                reference_col.is_null()
            ), f"{name} differs in its nulls"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                reference_col.to_numpy(),
                tolerance,
                tolerance / 10,
                err_msg=name,
            )
        else:
            assert actual_col.equals(
                reference_col
            ), f"{name} differs: {actual_col.combine_chunks().diff(reference_col.combine_chunks())[:400]}"
