"""Check that memory-intensive steps scale by partition count rather than partition size. All rows are synthetic."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.plans.cohort.selection import cohort_gases
from wardlens.plans.concepts import bedside
from wardlens.session import settings_applied

STAYS, ROWS_PER_STAY = 4000, 10
ADMISSION_TIME = "TIMESTAMP_NTZ '2207-01-01 00:00:00'"


@pytest.fixture
def charts(spark):
    stays_df = spark.range(STAYS).selectExpr(
        "id AS icustay_id",
        f"{ADMISSION_TIME} AS intime",
        f"{ADMISSION_TIME} AS outtime",
    )
    chart_events_df = spark.range(STAYS * ROWS_PER_STAY).selectExpr(
        f"id % {STAYS} AS icustay_id",
        f"{ADMISSION_TIME} + id * INTERVAL 1 SECOND AS charttime",
        "'heart_rate' AS label",
        "80D AS valuenum",
        "0 AS struck_out",
    )
    settings = {
        "spark.wardlens.rowsPerTask": "1000",
        "spark.wardlens.minBlockRows": "1000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings_applied(spark, settings):
        yield bedside.Charts(stays_df, chart_events_df)


def count_rows_per_task(df: DataFrame, row_count_expr: str = "1") -> list[int]:
    counts_df = df.select(
        F.spark_partition_id().alias("task"), F.expr(row_count_expr).alias("n")
    )
    return [n for _, n in counts_df.groupBy("task").sum("n").collect()]


def test_readings_aggregation_has_bounded_partition_size(charts):
    sizes = count_rows_per_task(charts.readings())
    assert sum(sizes) == STAYS * ROWS_PER_STAY and max(sizes) < 2000


def test_gas_join_with_large_cohort_has_bounded_partition_size(charts):
    sizes = count_rows_per_task(
        cohort_gases(
            charts.values(["heart_rate"]),
            charts.stays.withColumn("flag_shock", F.lit(1)),
        )
    )
    assert sum(sizes) == STAYS * ROWS_PER_STAY and max(sizes) < 2000


def test_time_weighted_vitals_have_bounded_partition_size(charts):
    sizes = count_rows_per_task(bedside.time_weighted_vitals(charts), "n_samples")
    assert sum(sizes) == STAYS * ROWS_PER_STAY and max(sizes) < 2000
