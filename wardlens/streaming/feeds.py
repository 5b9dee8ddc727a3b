"""Helpers for reading file streams and starting the queries that update stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardlens.session import settings_applied
from wardlens.sources.schemas import SCHEMAS
from wardlens.sources.store import Commit, Store

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_feed(
    spark: SparkSession, table: str, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the source table's declared schema."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def start(
    writer: DataStreamWriter, store: Store, name: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query that checkpoints under the store root and resumes from that checkpoint.

    ``every`` is the trigger interval, such as ``"1 minute"``. If it is ``None``, the query processes all
    available files and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with settings_applied(store.spark, STATE_SETTINGS):
        return (
            writer.option("checkpointLocation", f"{store.root}/_progress/{name}")
            .trigger(**trigger)
            .start()
        )


def maintain(
    updates: DataFrame,
    store: Store,
    name: str,
    apply_batch: Callable[[DataFrame, Commit], object],
    every: str | None,
) -> StreamingQuery:
    """Apply each micro-batch of new or updated rows to the store in a single commit.

    Spark may replay the last batch after a restart, so ``apply_batch`` must be idempotent.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.commit(f"{name} batch {batch_id}") as commit:
            apply_batch(batch_df, commit)

    return start(
        updates.writeStream.outputMode("update").foreachBatch(commit_batch),
        store,
        name,
        every,
    )
