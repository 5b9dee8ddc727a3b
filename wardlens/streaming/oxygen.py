"""Compute blood gas panels and daily PO2 aggregates from the stream of laboratory results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlens.functions.expressions import as_aliased_columns, sql_in
from wardlens.functions.numbers import is_finite
from wardlens.plans.cohort.exposure import OXYGEN_CLASSES, oxygen_class
from wardlens.plans.concepts.gases import (
    GAS_ITEMS,
    IS_ARTERIAL,
    IS_GAS_ITEM,
    PANEL_KEY,
    panel_aggregates,
)
from wardlens.sources.store import DELETED, Commit, Store, time_partition_expr
from wardlens.streaming.feeds import maintain

PANEL_TABLE = "arterial_panels"
DAILY_TABLE = "daily_po2"

MAIN_MEASURES = ("po2", "pco2", "ph", "lactate")


def track_gas_panels(
    labevents: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per arterial panel, with its four main measures and distinct result count.

    All results are counted, but values other than the specimen type and main measures are nulled before the shuffle.
    """
    value_exprs = {
        "value": f"IF(itemid = {GAS_ITEMS['specimen']}, value, NULL)",
        "valuenum": f"IF({sql_in('itemid', (GAS_ITEMS[name] for name in MAIN_MEASURES))}, valuenum, NULL)",
    }
    panels = (
        labevents.filter(f"{IS_GAS_ITEM} AND charttime IS NOT NULL")
        .select("row_id", *PANEL_KEY, "itemid", *as_aliased_columns(value_exprs))
        .dropDuplicates(["row_id"])
        .groupBy(*PANEL_KEY)
        .agg(*panel_aggregates(MAIN_MEASURES), F.count("*").alias("n_results"))
    )

    def upsert_batch(batch_df: DataFrame, commit: Commit) -> None:
        commit.merge(
            PANEL_TABLE,
            to_change_records(batch_df),
            PANEL_KEY,
            time_partition_expr(store.spark, "charttime"),
        )

    return maintain(panels, store, PANEL_TABLE, upsert_batch, every)


def track_daily_po2(
    labevents: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain the mean PO2 and counts of low, normal and high results per calendar day, across all specimen types."""
    is_valid_po2 = f"itemid = {GAS_ITEMS['po2']} AND charttime IS NOT NULL AND valuenum >= 0 AND {is_finite('valuenum')}"
    count_exprs = {
        f"n_{name}": f"count_if(class = '{name}')" for name in OXYGEN_CLASSES
    }
    daily_stats = (
        labevents.filter(is_valid_po2)
        .select(
            "row_id",
            "valuenum",
            *as_aliased_columns(
                {"chart_day": "DATE(charttime)", "class": oxygen_class("valuenum")}
            ),
        )
        .dropDuplicates(["row_id"])
        .groupBy("chart_day")
        .agg(*as_aliased_columns({**count_exprs, "mean_po2": "avg(valuenum)"}))
    )
    return maintain(
        daily_stats,
        store,
        DAILY_TABLE,
        lambda batch_df, commit: commit.merge(DAILY_TABLE, batch_df, ["chart_day"]),
        every,
    )


def to_change_records(panels: DataFrame) -> DataFrame:
    """Convert arterial panels to upserts, and panels where another specimen type takes precedence to deletes."""
    return (
        panels.filter("specimen_rank IS NOT NULL")
        .withColumn(DELETED, ~F.expr(IS_ARTERIAL))
        .drop("specimen_rank")
    )
