"""A simplified organ failure score for the first ICU day."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.categories import Bands
from wardlens.operators.features import with_total_score
from wardlens.operators.joins import assemble_features

# Scoring bands by organ system and measurement, in priority order. The first non-null score is used, even if 0.
ORGAN_POINTS = {
    "respiration": {"pao2fio2_min": Bands([100, 200, 300, 400], [4, 3, 2, 1, 0])},
    "coagulation": {
        "platelet_min_firstday": Bands([20, 50, 100, 150], [4, 3, 2, 1, 0])
    },
    "liver": {"bilirubin_max_firstday": Bands([1.2, 2, 6, 12], [0, 1, 2, 3, 4])},
    "cardiovascular": {
        "vaso_firstday": Bands([1], [None, 3]),
        "mean_bp_min": Bands([70], [1, 0]),
    },
    "cns": {"gcs_min": Bands([6, 10, 13, 15], [4, 3, 2, 1, 0])},
    "renal": {"creatinine_max_firstday": Bands([1.2, 2, 3.5, 5], [0, 1, 2, 3, 4])},
}


def compute_organ_failure_points(
    stays: DataFrame,
    *,
    oxygenation: DataFrame,
    labs: DataFrame,
    vitals: DataFrame,
    coma: DataFrame,
    support: DataFrame,
    points: Mapping[str, Mapping[str, Bands]] = ORGAN_POINTS,
) -> DataFrame:
    """Compute each stay's score per organ system (null if unmeasured) and the ``total``."""
    worst_ratio = oxygenation.groupBy("icustay_id").agg(
        F.min("pao2fio2").alias("pao2fio2_min")
    )
    features = assemble_features(
        stays.select("icustay_id"),
        [worst_ratio, labs, vitals, coma, support],
        "icustay_id",
    )
    components = {
        organ: F.coalesce(*(bands.score(column) for column, bands in specs.items()))
        for organ, specs in points.items()
    }
    return with_total_score(features, components, "total").select(
        "icustay_id", *points, "total"
    )
