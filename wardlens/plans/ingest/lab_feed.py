"""Incremental ingestion of the lab CSV feed into a typed table."""

import math

from pyspark.sql import DataFrame

from wardlens.session import run_concurrently
from wardlens.sources.literals import create_literal_df
from wardlens.sources.loads import PendingFiles
from wardlens.sources.schemas import SCHEMAS
from wardlens.sources.scratch import pin
from wardlens.sources.store import Store, time_partition_expr
from wardlens.sources.text_files import read_csv

RESULTS_TABLE = "labevents"
MALFORMED_TABLE = "malformed_labevents"
REQUIRED = ("row_id", "subject_id", "itemid")

# Sized to avoid spilling: each task sorts its rows twice, once to deduplicate and once for the partitioned write.
RESULTS_PER_TASK = 1_500_000


def load_lab_feed(store: Store, path: str, line_separator: str = "\n") -> DataFrame:
    """Ingest unprocessed files, quarantine malformed records and return the stored results table.

    A redelivered result has the same sample time, so only the partitions affected by the new files are checked
    for duplicates. Deduplication and the write share a single shuffle.
    """
    spark = store.spark
    schema = SCHEMAS["labevents"]
    pending_files = PendingFiles(store, path, "lab feed")
    if not pending_files.paths:
        return (
            store.read(RESULTS_TABLE)
            if store.exists(RESULTS_TABLE)
            else create_literal_df(spark, [], schema)
        )
    parsed = read_csv(
        spark,
        pending_files.paths,
        schema,
        malformed_column="unparsed",
        line_separator=line_separator,
    )
    columns = parsed.drop("unparsed").columns
    null_checks = " ".join(
        f"WHEN {name} IS NULL THEN '{name} is missing'" for name in REQUIRED
    )
    reason_expr = f"CASE WHEN unparsed IS NOT NULL THEN 'a field does not fit its type' {null_checks} END AS reason"
    records = pin(parsed).selectExpr("*", reason_expr)

    valid = records.filter("reason IS NULL").select(*columns)
    if store.exists(RESULTS_TABLE):
        existing = store.read(RESULTS_TABLE, near=valid)
        new_results = valid.dropDuplicates(["row_id"]).join(
            existing, "row_id", "left_anti"
        )
    else:
        n_partitions = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(valid.count() / RESULTS_PER_TASK),
        )
        new_results = valid.repartitionByRange(n_partitions, "row_id").dropDuplicates(
            ["row_id"]
        )
    malformed = records.filter("reason IS NOT NULL").selectExpr(
        f"coalesce(unparsed, to_json(struct({', '.join(columns)}))) AS record", "reason"
    )
    partition_expr = time_partition_expr(spark, "charttime")
    with store.commit("lab feed") as commit:
        writes = {
            "results": lambda: commit.merge(
                RESULTS_TABLE, new_results, ["row_id"], partition_expr, placed=True
            ),
            "malformed": lambda: commit.merge(
                MALFORMED_TABLE, malformed.distinct(), ["record"]
            ),
            "files": lambda: pending_files.record(commit),
        }
        run_concurrently(spark, writes)
    return store.read(RESULTS_TABLE)
