"""Test that queries return the same rows when part of each shuffle's output is lost and recomputed."""

from functools import partial

import pytest
from pyspark.sql import DataFrame

from tests.support import assert_same_rows, get_data_dir
from wardlens.llm import queries
from wardlens.session import run_concurrently, settings_applied

SHUFFLE_QUERIES = (
    queries.language_id,
    queries.sequence_packing,
    queries.balanced_shards,
    queries.inner_product_search,
    queries.line_dedup,
    queries.minhash_dedup,
    queries.suffix_array_dedup,
    queries.exact_dedup,
)
MULTI_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def simulate_shuffle_loss(df: DataFrame) -> int:
    """Execute the plan, unregister every other map output to simulate executor loss, and return the number lost."""
    spark_env = df.sparkSession._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()
    pending_rdds = [df._jdf.queryExecution().executedPlan().execute()]
    visited_ids = set()
    num_lost = 0
    pending_rdds[0].count()
    while pending_rdds:
        dependencies = pending_rdds.pop().dependencies()
        for dependency in map(dependencies.apply, range(dependencies.size())):
            parent = dependency.rdd()
            if parent.id() in visited_ids:
                continue
            visited_ids.add(parent.id())
            pending_rdds.append(parent)
            if dependency.getClass().getSimpleName() == "ShuffleDependency":
                for map_index in range(0, parent.getNumPartitions(), 2):
                    tracker.unregisterMapOutput(
                        dependency.shuffleId(), map_index, shuffle_server_id
                    )
                num_lost += parent.getNumPartitions() - tracker.getNumAvailableOutputs(
                    dependency.shuffleId()
                )
    return num_lost


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return baseline and recovered rows by query, injecting shuffle loss before checkpoints and final collection."""
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    loss_counts = []
    for table in ("documents", "embeddings"):
        table_df = queries.read_table(spark, get_data_dir("sf0.001"), table)
        table_df.repartition(3).write.parquet(f"{data_dir}/{table}.parquet")

    def inject_shuffle_loss(df: DataFrame) -> DataFrame:
        loss_counts.append(simulate_shuffle_loss(df))
        return df

    def run_query(query, before_collect):
        return before_collect(query(spark, data_dir)).toArrow()

    with settings_applied(
        spark, MULTI_PARTITION_CONF
    ), pytest.MonkeyPatch.context() as patch:
        baseline = run_concurrently(
            spark,
            {
                query: partial(run_query, query, lambda df: df)
                for query in SHUFFLE_QUERIES
            },
        )
        original_checkpoint = type(table_df).checkpoint
        patch.setattr(
            type(table_df),
            "checkpoint",
            lambda df: original_checkpoint(inject_shuffle_loss(df)),
        )
        recovered = run_concurrently(
            spark,
            {
                query: partial(run_query, query, inject_shuffle_loss)
                for query in SHUFFLE_QUERIES
            },
        )
    assert sum(loss_counts) > 2 * len(SHUFFLE_QUERIES)
    return baseline, recovered


@pytest.mark.parametrize("query", SHUFFLE_QUERIES)
def test_results_are_unchanged_after_shuffle_loss(results, query):
    baseline, recovered = results
    assert baseline[query].num_rows
    assert_same_rows(recovered[query], baseline[query])
