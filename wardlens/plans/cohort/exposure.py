"""Oxygen exposure: the time-weighted arterial oxygen pressure (PaO2) over the first ICU day."""

from pyspark.sql import Column, DataFrame

from wardlens.functions.categories import cut, recode
from wardlens.functions.expressions import ColumnLike, sql_in
from wardlens.functions.times import MICROS_PER_HOUR
from wardlens.operators.joins import spread_join
from wardlens.operators.skew import Split, plan_split
from wardlens.operators.weighting import rounded_weighted_mean, sample_weights
from wardlens.plans.concepts.gas_history import gas_history, aggregate_per_stay
from wardlens.plans.concepts.stays import FIRST_DAY_HOURS

# Thresholds for low, normal and high PaO2 in mmHg; upper bounds are inclusive.
LOW_OXYGEN, HIGH_OXYGEN = 70, 120
OXYGEN_BREAKS = (0, LOW_OXYGEN, HIGH_OXYGEN, float("inf"))
OXYGEN_CLASSES = ("hypo", "normo", "hyper")

# Comparison groups, with the unexposed (reference) group first.
GROUPS = ("normo", "hyper")
IN_EXPOSURE_GROUP = sql_in("hypero2", GROUPS)
EXPOSED = "hypero2 = 'hyper'"

CLASS_COLUMN_BY_MEAN = {"twavg_po2": "hypero2", "twavg_closed": "hypero2_closed"}

ADMISSION_TYPE_LABELS = {
    "EMERGENCY": "Emergency/Urgent",
    "URGENT": "Emergency/Urgent",
    "ELECTIVE": "Elective",
}


def oxygen_class(po2_col: str) -> Column:
    """Bin PaO2 into oxygen classes, returning null for missing or negative values."""
    return cut(po2_col, OXYGEN_BREAKS, OXYGEN_CLASSES)


def exposure_samples(stays: DataFrame, gases: DataFrame) -> DataFrame:
    """Return each stay's PaO2 samples from ICU admission onward, with time weights and hours since the prior sample."""
    samples = gases.select("subject_id", "charttime", "po2").dropna()
    split = plan_split(samples, ["subject_id"], "charttime")
    stay_samples = spread_join(
        samples, stays.select("subject_id", "icustay_id", "intime"), split
    ).filter("charttime >= intime")
    weighted_df = sample_weights(
        stay_samples,
        ["subject_id", "icustay_id"],
        "charttime",
        "po2",
        "intime",
        FIRST_DAY_HOURS,
        split,
    )
    return weighted_df.selectExpr(
        "icustay_id",
        "INT(sample_num) AS sample_num",
        "charttime",
        "po2",
        f"gap / {MICROS_PER_HOUR} AS gap_hours",
        f"weight / {MICROS_PER_HOUR} AS weight_hours",
    )


def with_weights(history: DataFrame, split: Split) -> DataFrame:
    """Add time weights to a ``gas_history``, using the skew split planned for its source blood gases.

    After day one, only the first sample can carry weight, so merging the later samples does not affect the result.
    """
    keys = list(dict.fromkeys([*split.keys, "icustay_id"]))
    return sample_weights(
        history, keys, "charttime", "po2_first", "intime", FIRST_DAY_HOURS, split
    )


def weighted_means() -> dict[str, ColumnLike]:
    """Return aggregate expressions for ``with_weights`` output: ``n_samples`` and weighted mean PaO2 to two decimals.

    Unlike ``twavg_po2``, ``twavg_closed`` uses the first sample after day one to cover the remainder of day one.
    """
    return {
        "n_samples": "sum(IF(sample_num IS NULL, 0, po2_count))",
        "twavg_po2": rounded_weighted_mean("po2_first", "weight", digits=2),
        "twavg_closed": rounded_weighted_mean("po2_first", "closed_weight", digits=2),
    }


def with_classes(df: DataFrame) -> DataFrame:
    """Add an oxygen class column for each weighted mean column in the DataFrame."""
    return df.withColumns(
        {
            name: oxygen_class(mean)
            for mean, name in CLASS_COLUMN_BY_MEAN.items()
            if mean in df.columns
        }
    )


def stay_exposure(
    stays: DataFrame, gases: DataFrame, join_key: str = "subject_id"
) -> DataFrame:
    """Compute ``n_samples``, ``twavg_po2`` and ``hypero2`` per stay with samples, joining gases by patient or stay."""
    history = gas_history(stays, gases, join_key).filter(
        "charttime >= intime AND po2_count > 0"
    )
    means = aggregate_per_stay(
        with_weights(history, plan_split(gases, [join_key], "charttime")),
        weighted_means(),
    )
    return with_classes(means.drop("twavg_closed"))


def with_report_labels(cohort: DataFrame) -> DataFrame:
    """Recode admission types to the categories used in the report."""
    return cohort.withColumn(
        "admission_type", recode("admission_type", ADMISSION_TYPE_LABELS)
    )
