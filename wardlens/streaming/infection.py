"""Detect suspected infections by joining the streams of cultures and medication orders."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardlens.functions.times import hours_between
from wardlens.operators.temporal import interval_join
from wardlens.plans.concepts.infection import (
    CULTURE_TIME,
    ORDER_HOURS_AFTER,
    ORDER_HOURS_BEFORE,
    systemic_orders,
)
from wardlens.sources.store import Store
from wardlens.streaming.feeds import start

SIGNAL_TABLE = "infection_signals"
SIGNAL_SCHEMA = "hadm_id BIGINT, culture_time TIMESTAMP_NTZ, atb_time TIMESTAMP_NTZ, hours_to_antibiotic DOUBLE"


def track_infection_signals(
    cultures: DataFrame,
    prescriptions: DataFrame,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Emit a signal for each culture and antibiotic order pair from the same admission within the join window.

    Either record may arrive first. Signals are never retracted, so Spark's file sink appends each exactly once.
    """
    culture_times = (
        cultures.selectExpr("hadm_id", f"{CULTURE_TIME} AS culture_time")
        .dropna()
        .dropDuplicates()
    )
    antibiotics = systemic_orders(prescriptions, antibiotics_only=True)
    order_times = (
        antibiotics.selectExpr("hadm_id", "startdate AS atb_time")
        .dropna()
        .dropDuplicates()
    )
    signals = (
        interval_join(
            culture_times,
            order_times,
            "hadm_id",
            "culture_time",
            "atb_time",
            ORDER_HOURS_BEFORE,
            ORDER_HOURS_AFTER,
        )
        .filter("atb_time != culture_time")
        .select(
            "hadm_id",
            "culture_time",
            "atb_time",
            hours_between("culture_time", "atb_time").alias("hours_to_antibiotic"),
        )
    )
    return start(
        signals.writeStream.format("parquet").option(
            "path", f"{store.root}/{SIGNAL_TABLE}"
        ),
        store,
        SIGNAL_TABLE,
        every,
    )


def read_signals(store: Store) -> DataFrame:
    """Read all infection signals written so far."""
    return store.spark.read.schema(SIGNAL_SCHEMA).parquet(
        f"{store.root}/{SIGNAL_TABLE}"
    )
