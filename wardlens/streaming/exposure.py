"""Incrementally compute oxygen exposure per ICU stay from the stream of laboratory results.

A stay's mean depends only on its first sample and those in the next 24 hours; later samples only affect the count.
The count and first sample time are stored per stay and updated from each batch's changes. A batch therefore reads
stored samples only from the time partitions where it changes a sample or a mean, regardless of the history's length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardlens.functions.expressions import as_aliased_columns
from wardlens.operators.skew import plan_split
from wardlens.operators.temporal import condensed_join, interval_join
from wardlens.operators.weighting import rounded_weighted_mean, sample_weights
from wardlens.plans.cohort.exposure import with_classes
from wardlens.plans.concepts.gases import PANEL_KEY, gas_panels
from wardlens.plans.concepts.stays import END_OF_FIRST_DAY, FIRST_DAY_HOURS
from wardlens.session import run_concurrently
from wardlens.sources.scratch import pin
from wardlens.sources.store import (
    DELETED,
    Commit,
    Store,
    time_partition_expr,
    merge_changes,
)
from wardlens.streaming.feeds import maintain
from wardlens.streaming.oxygen import to_change_records

SAMPLE_TABLE = "po2_samples"
EXPOSURE_TABLE = "first_day_exposure"

# Broadcast patient IDs for up to this many stays to filter out other patients' samples before the shuffle.
MAX_BROADCAST_STAYS = 500_000

# Per-stay state besides the ID and ``intime``. ``last_time`` is an upper bound, as that sample may have been deleted.
_SUMMARY_COLUMN_TYPES = {
    "n_samples": "BIGINT",
    "first_time": "TIMESTAMP_NTZ",
    "last_time": "TIMESTAMP_NTZ",
    "twavg_po2": "DOUBLE",
}


def track_first_day_exposure(
    labevents: DataFrame, stays: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain the time-weighted mean PO2 and exposure class of each stay with samples. ``stays`` must not change."""

    def upsert_batch(batch_df: DataFrame, commit: Commit) -> None:
        spark = store.spark
        changes = pin(to_change_records(batch_df.filter("po2 IS NOT NULL")))
        partition_exprs = {
            time_column: time_partition_expr(spark, time_column)
            for time_column in ("charttime", "intime")
        }
        merge_tasks = {
            SAMPLE_TABLE: lambda: commit.merge(
                SAMPLE_TABLE, changes, PANEL_KEY, partition_exprs["charttime"]
            ),
            EXPOSURE_TABLE: lambda: commit.merge(
                EXPOSURE_TABLE,
                _SampleChangeBatch(store, changes).exposures(stays),
                ["icustay_id"],
                partition_exprs["intime"],
            ),
        }
        run_concurrently(spark, merge_tasks)

    return maintain(
        gas_panels(labevents.filter("charttime IS NOT NULL"), ["po2"]),
        store,
        EXPOSURE_TABLE,
        upsert_batch,
        every,
    )


def read_current_exposure(store: Store) -> DataFrame:
    """Return the current sample count, time-weighted mean PO2 and exposure class for each stay."""
    return store.read(EXPOSURE_TABLE).select(
        "icustay_id", "n_samples", "twavg_po2", "hypero2"
    )


class _SampleChangeBatch:
    """A batch of sample changes, diffed against the stored samples so that replays are idempotent."""

    def __init__(self, store: Store, changes: DataFrame):
        self._store, self._changes = store, changes

    def exposures(self, stays: DataFrame) -> DataFrame:
        """Return exposure change records for the stays affected by this batch."""
        summaries = pin(self._updated_summaries(pin(self._effects(stays))))
        if not (stale_summaries := summaries.filter("first_is_withdrawn")).isEmpty():
            summaries = pin(
                summaries.filter("NOT first_is_withdrawn").unionByName(
                    self._with_next_first(stale_summaries)
                )
            )
        means = self._means(summaries.filter("mean_changes AND n_samples > 0"))
        exposures = summaries.join(means, "icustay_id", "left").withColumn(
            "twavg_po2", F.expr("IF(mean_changes, mean, twavg_po2)")
        )
        return with_classes(
            exposures.select("icustay_id", "intime", *_SUMMARY_COLUMN_TYPES)
        ).withColumn(DELETED, F.expr("n_samples = 0"))

    def _stored_samples(self, near: DataFrame) -> DataFrame:
        if self._store.exists(SAMPLE_TABLE):
            return self._store.read(SAMPLE_TABLE, near)
        return self._changes.drop(DELETED).filter("false")

    def _samples_between(self, stays: DataFrame, start: str, end: str) -> DataFrame:
        """Return samples with this batch's changes applied, covering at least ``start`` to ``end`` for each stay."""
        days = stays.selectExpr(
            f"explode(sequence(DATE({start}), DATE({end}))) AS charttime"
        )
        stored_samples, changes = self._stored_samples(days), self._changes
        if stays.count() <= MAX_BROADCAST_STAYS:
            patient_ids = F.broadcast(stays.select("subject_id"))
            stored_samples, changes = (
                df.join(patient_ids, "subject_id", "left_semi")
                for df in (stored_samples, changes)
            )
        return merge_changes(stored_samples, changes, PANEL_KEY)

    def _effects(self, stays: DataFrame) -> DataFrame:
        """Return each affected stay's sample count delta, earliest change time and time range of upserted samples."""
        existing_keys = self._stored_samples(self._changes).selectExpr(
            *PANEL_KEY, "true AS known"
        )
        delta_specs = {
            "gain": (f"BIGINT(NOT {DELETED}) - BIGINT(known IS NOT NULL)", "sum"),
            "first_new": (f"IF({DELETED}, NULL, charttime)", "min"),
            "last_new": (f"IF({DELETED}, NULL, charttime)", "max"),
        }
        changes = self._changes.join(existing_keys, list(PANEL_KEY), "left").filter(
            f"known OR NOT {DELETED}"
        )
        changes = pin(
            changes.select(
                *PANEL_KEY,
                *as_aliased_columns(
                    {name: expr for name, (expr, _) in delta_specs.items()}
                ),
            )
        )
        agg_exprs = {
            name: f"{agg_func}({name})" for name, (_, agg_func) in delta_specs.items()
        }
        return _aggregate_since_intime(stays, changes, agg_exprs)

    def _updated_summaries(self, deltas: DataFrame) -> DataFrame:
        if self._store.exists(EXPOSURE_TABLE):
            stored_summaries = self._store.read(EXPOSURE_TABLE, deltas).select(
                "icustay_id", *_SUMMARY_COLUMN_TYPES
            )
            joined_df = deltas.join(stored_summaries, "icustay_id", "left")
        else:
            joined_df = deltas.selectExpr(
                "*",
                *(
                    f"CAST(NULL AS {dtype}) AS {name}"
                    for name, dtype in _SUMMARY_COLUMN_TYPES.items()
                ),
            )
        deleted_samples = self._changes.filter(DELETED).selectExpr(
            "subject_id", "charttime AS first_time", DELETED
        )
        return joined_df.join(
            deleted_samples, ["subject_id", "first_time"], "left"
        ).selectExpr(
            "icustay_id",
            "subject_id",
            "intime",
            "coalesce(n_samples, 0) + gain AS n_samples",
            "least(first_time, first_new) AS first_time",
            "greatest(last_time, last_new) AS last_time",
            "twavg_po2",
            f"first_time IS NULL OR earliest <= greatest(first_time, {END_OF_FIRST_DAY}) AS mean_changes",
            f"{DELETED} IS NOT NULL AS first_is_withdrawn",
        )

    def _with_next_first(self, stays: DataFrame) -> DataFrame:
        """Recompute ``first_time`` from all remaining samples. Only needed when a stay's first sample is deleted."""
        first_times = _aggregate_since_intime(
            stays, self._samples_between(stays, "first_time", "last_time"), {}
        )
        first_times = first_times.selectExpr("icustay_id", "earliest AS first_time")
        return stays.drop("first_time").join(first_times, "icustay_id", "left")

    def _means(self, stays: DataFrame) -> DataFrame:
        samples = self._samples_between(
            stays, "first_time", f"first_time + INTERVAL {FIRST_DAY_HOURS} HOURS"
        )
        anchors = stays.select("icustay_id", "subject_id", "intime", "first_time")
        window_samples = pin(
            interval_join(
                anchors,
                samples,
                "subject_id",
                "first_time",
                "charttime",
                0,
                FIRST_DAY_HOURS,
            )
        )
        split_plan = plan_split(window_samples, ["icustay_id"], "charttime")
        weighted_samples = sample_weights(
            window_samples,
            ["icustay_id"],
            "charttime",
            "po2",
            "intime",
            FIRST_DAY_HOURS,
            split_plan,
        )
        return weighted_samples.groupBy("icustay_id").agg(
            rounded_weighted_mean("po2", "weight", digits=2).alias("mean")
        )


def _aggregate_since_intime(
    stays: DataFrame, samples: DataFrame, agg_exprs: dict[str, str]
) -> DataFrame:
    """Compute the ``earliest`` time and ``agg_exprs`` over each stay's samples at or after ``intime``, if it has any."""
    anchors = stays.select("icustay_id", "subject_id", "intime")
    history = condensed_join(
        anchors, samples, "subject_id", "charttime", ["intime"], agg_exprs
    )
    samples_by_stay = history.filter("charttime >= intime").groupBy(*anchors.columns)
    return samples_by_stay.agg(
        *as_aliased_columns({"earliest": "min(charttime)", **agg_exprs})
    )
