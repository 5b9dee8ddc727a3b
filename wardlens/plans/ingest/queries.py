"""Ingestion jobs that run on a directory of source tables.

Each job writes its tables to ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlens.plans.ingest import gas_refresh, snapshot, validation
from wardlens.sources.store import Store
from wardlens.sources.tables import Tables, read_tables, table_path


def source_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a typed snapshot of all source tables and return their row counts and per-column null counts."""
    store = Store(spark, out_dir)
    snapshot.write_snapshot(Tables.from_folder(spark, data_dir), store)
    return snapshot.profile_snapshot(store)


def source_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write source rows that fail referential integrity or timestamp order checks, and count failures per rule."""
    return validation.validate_sources(
        Tables.from_folder(spark, data_dir), Store(spark, out_dir)
    )


def arterial_gases_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cuts: Sequence[str] = ("2213-01-01", "2214-01-01"),
) -> DataFrame:
    """Refresh the blood gas table from stay changes and new result files, batched by ``storetime`` at ``cuts``."""
    (stays,) = read_tables(spark, data_dir, "icustays")
    return gas_refresh.refresh_gases(
        Store(spark, out_dir), stays, table_path(data_dir, "labevents"), cuts
    )
