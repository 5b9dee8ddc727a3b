"""Typed snapshots of the source tables that analysts can query while the sources continue to change."""

import re
from functools import partial

from pyspark.sql import DataFrame

from wardlens.operators.profile import null_counts
from wardlens.operators.reshape import union_by_name
from wardlens.session import run_concurrently
from wardlens.sources.schemas import SCHEMAS
from wardlens.sources.store import Store
from wardlens.sources.tables import Tables


def write_snapshot(tables: Tables, store: Store) -> None:
    """Overwrite all snapshot tables in one commit, failing before any write if a column is missing or mistyped."""
    tables.check()
    with store.commit("snapshot") as commit:
        run_concurrently(
            store.spark,
            {name: partial(commit.replace, name, tables[name]) for name in SCHEMAS},
        )


def profile_snapshot(store: Store) -> DataFrame:
    """Return the row count and per-column null counts of each snapshot table."""
    return union_by_name(
        null_counts(store.read(name)).selectExpr(
            f"'{name}' AS table_name",
            "variable AS column_name",
            "n_rows",
            "n_missing AS n_null",
        )
        for name in SCHEMAS
    )


def run_sql_query(store: Store, query: str) -> DataFrame:
    """Run SQL against a store, registering a read-only temp view for each table whose name appears in ``query``."""
    for name in set(re.findall(r"\w+", query.lower())).intersection(store.names()):
        # The projection makes the view read-only: Spark allows INSERT into a view of a plain file relation.
        store.read(name).select("*").createOrReplaceTempView(name)
    return store.spark.sql(query)
