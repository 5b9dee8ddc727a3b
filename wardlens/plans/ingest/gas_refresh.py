"""Incremental refresh of the arterial blood gas table from batches of lab results.

A late-arriving result can update any earlier panel, so panels for all specimen types are stored alongside the gases.
Panels hold only maximum values, so batches can overlap, be replayed or arrive out of order. Both tables are
partitioned by time, so a batch reads only the affected partitions and writes only the changed rows.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.expressions import sql_and
from wardlens.operators.joins import null_safe_join
from wardlens.operators.skew import plan_split
from wardlens.plans.concepts.gases import (
    ARTERIAL,
    IS_ARTERIAL,
    PANEL_KEY,
    attach_to_stays,
    full_panels,
)
from wardlens.session import run_concurrently
from wardlens.sources.files import verbatim
from wardlens.sources.literals import create_literal_df
from wardlens.sources.loads import PendingFiles, split_loads_by_range
from wardlens.sources.schemas import SCHEMAS
from wardlens.sources.scratch import pin
from wardlens.sources.store import DELETED, Store, time_partition_expr

GAS_TABLE = "arterial_gases"
PANEL_TABLE = "gas_panels"
STAY_TABLE = "gas_stays"
GAS_KEY = ("icustay_id", "charttime")
STAY_KEY = ("icustay_id", "subject_id")


def refresh_gases(
    store: Store, stays: DataFrame, path: str, cuts: Sequence[str] = ()
) -> DataFrame:
    """Sync changes to ``stays``, then merge the unprocessed lab result files under ``path``.

    Rows are batched at the ``storetime`` boundaries in ``cuts``. Interrupted runs resume at the first unapplied batch.
    """
    spark, schema = store.spark, SCHEMAS["labevents"]
    sync_stays(store, stays)
    empty_df = create_literal_df(spark, [], schema)
    for label in split_loads_by_range(empty_df, "storetime", cuts):
        pending_files = PendingFiles(store, path, label)
        if pending_files.paths or not store.exists(PANEL_TABLE):
            results = (
                spark.read.schema(schema).parquet(*map(verbatim, pending_files.paths))
                if pending_files.paths
                else empty_df
            )
            _merge_results(
                store,
                stays,
                split_loads_by_range(results, "storetime", cuts)[label],
                label,
                pending_files,
            )
    return store.read(GAS_TABLE)


def apply_load(store: Store, stays: DataFrame, results: DataFrame, label: str) -> bool:
    """Apply results from any source as ``refresh_gases`` does, skipping the batch if ``label`` is already committed."""
    sync_stays(store, stays)
    if is_new := label not in store.labels():
        _merge_results(store, stays, results, label)
    return is_new


def sync_stays(store: Store, stays: DataFrame) -> None:
    """Backfill blood gases for new stays from the stored panels, and delete those of removed stays."""
    if not store.exists(STAY_TABLE):
        return
    current = stays.selectExpr(*STAY_KEY, "true AS now")
    previous = store.read(STAY_TABLE).selectExpr("*", "true AS before")
    stay_changes = current.join(previous, list(STAY_KEY), "full").filter(
        "NOT now <=> before"
    )
    stay_changes = pin(stay_changes.selectExpr(*STAY_KEY, f"now IS NULL AS {DELETED}"))
    if stay_changes.isEmpty():
        return
    gas_changes = pin(
        _join_panels_to_stays(store.read(PANEL_TABLE).filter(IS_ARTERIAL), stay_changes)
    )
    # Reassigning a stay to another patient can produce a delete and an upsert for the same key. Keep the upsert.
    upserts = gas_changes.filter(f"NOT {DELETED}")
    deletes = null_safe_join(
        gas_changes.filter(DELETED), upserts.select(*GAS_KEY), GAS_KEY, "left_anti"
    )
    with store.commit("stays") as commit:
        commit.merge(GAS_TABLE, upserts.unionByName(deletes), GAS_KEY)
        commit.merge(STAY_TABLE, stay_changes, STAY_KEY)


def _merge_results(
    store: Store,
    stays: DataFrame,
    results: DataFrame,
    label: str,
    pending_files: PendingFiles | None = None,
) -> None:
    is_initial_load = not store.exists(PANEL_TABLE)
    incoming = pin(full_panels(results))
    if is_initial_load:
        panels = incoming.withColumn("was_arterial", F.lit(False))
    else:
        panels = _completed(incoming, store.read(PANEL_TABLE, near=incoming))
    gas_changes = _join_panels_to_stays(
        panels.filter(f"{IS_ARTERIAL} OR was_arterial").withColumn(
            DELETED, ~F.expr(IS_ARTERIAL)
        ),
        stays,
    )
    partition_expr = time_partition_expr(store.spark, "charttime")
    with store.commit(label) as commit:
        writes = {
            PANEL_TABLE: partial(
                commit.merge,
                PANEL_TABLE,
                panels.drop("was_arterial"),
                PANEL_KEY,
                partition_expr,
            ),
            GAS_TABLE: partial(
                commit.merge, GAS_TABLE, gas_changes, GAS_KEY, partition_expr
            ),
        }
        if is_initial_load:
            writes[STAY_TABLE] = partial(
                commit.merge, STAY_TABLE, stays.select(*STAY_KEY), STAY_KEY
            )
        if pending_files:
            writes["files"] = partial(pending_files.record, commit)
        run_concurrently(store.spark, writes)


def _join_panels_to_stays(panels: DataFrame, stays: DataFrame) -> DataFrame:
    return attach_to_stays(
        panels, stays, plan_split(panels, ["subject_id"], "charttime"), carry=[DELETED]
    )


def _completed(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Merge incoming panels with their stored values and return only the new or changed panels."""
    value_columns = [name for name in incoming.columns if name not in PANEL_KEY]
    matched = null_safe_join(
        stored, incoming.select(*PANEL_KEY), PANEL_KEY, "left_semi"
    )
    existing = matched.selectExpr(
        *PANEL_KEY,
        "true AS is_known",
        *(f"{name} AS known_{name}" for name in value_columns),
    )
    is_unchanged = sql_and(
        f"greatest({name}, known_{name}) <=> known_{name}" for name in value_columns
    )
    merged = null_safe_join(incoming, existing, PANEL_KEY, "left").selectExpr(
        *PANEL_KEY,
        *(f"greatest({name}, known_{name}) AS {name}" for name in value_columns),
        f"known_specimen_rank <=> {ARTERIAL} AS was_arterial",
        f"is_known IS NULL OR NOT ({is_unchanged}) AS changes",
    )
    # Checkpoint before filtering; otherwise constraint propagation infers a constraint for every subset of the columns.
    return pin(merged).filter("changes").drop("changes")
