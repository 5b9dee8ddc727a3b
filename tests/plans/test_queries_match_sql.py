"""Check that every query with a reference SQL implementation returns the same rows as that SQL."""

import pytest

from tests.support import (
    SMALL_BLOCK_CONF,
    assert_same_rows,
    get_data_dir,
    expected,
    run_queries,
)
from wardlens.plans.catalog import QUERIES
from wardlens.plans.plain_sql import load_sql_queries
from wardlens.session import settings_applied

QUERIES_WITH_SQL = [name for name in QUERIES if name in load_sql_queries()]

# The statistical queries share a cohort and operators, so a representative subset is enough.
STATISTICS_QUERIES = ("table_survivors", "kaplan_meier_curves", "log_rank_test")
BLOCK_SPLIT_QUERIES = [
    name
    for name in QUERIES_WITH_SQL
    if name in STATISTICS_QUERIES
    or QUERIES[name].__module__.split(".")[2] not in ("analysis", "study_run")
]


@pytest.fixture(scope="module")
def typical(spark):
    return run_queries(spark, get_data_dir("sf0.01"), QUERIES_WITH_SQL)


@pytest.fixture(scope="module")
def awkward(spark, awkward_folder):
    with settings_applied(
        spark, {**SMALL_BLOCK_CONF, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        return run_queries(spark, awkward_folder, BLOCK_SPLIT_QUERIES)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_typical_data(typical, name):
    assert_same_rows(typical[name].result(), expected(name, get_data_dir("sf0.01")))


@pytest.mark.parametrize("name", BLOCK_SPLIT_QUERIES)
def test_matches_sql_on_edge_cases_with_hot_keys_split_and_auto_broadcast_disabled(
    awkward, awkward_folder, name
):
    assert_same_rows(awkward[name].result(), expected(name, awkward_folder))
