"""Checks for the referential integrity and timestamp ordering that the cohort joins rely on."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.expressions import literal
from wardlens.operators.joins import salted_join, spread_join
from wardlens.operators.reshape import aggregate_rows, union_by_name
from wardlens.operators.skew import plan_split
from wardlens.sources.store import Store
from wardlens.sources.tables import Tables


def find_invalid_rows(tables: Tables) -> dict[str, dict[str, DataFrame]]:
    """Return the rows that fail validation, keyed by table and then by rule."""
    stays = tables["icustays"]
    admissions = tables["admissions"]
    patients = tables["patients"]
    join_on_patient = partial(
        spread_join, stays, split=plan_split(stays, ["subject_id"], "icustay_id")
    )
    with_death_date = join_on_patient(patients.select("subject_id", "dod"))
    return {
        "icustays": {
            "stay_patient": join_on_patient(patients, how="left_anti"),
            "stay_admission": join_on_patient(
                admissions, how="left_anti", also_on=["hadm_id"]
            ),
            "stay_times": stays.filter("outtime IS NULL OR outtime < intime"),
            "stay_after_death": with_death_date.filter("DATE(dod) < DATE(intime)").drop(
                "dod"
            ),
        },
        "admissions": {
            "admission_times": admissions.filter(
                "dischtime IS NULL OR dischtime < admittime"
            )
        },
        "patients": {
            "death_flag": patients.filter("(expire_flag <=> 1) != (dod IS NOT NULL)")
        },
        "labevents": {"lab_time": tables["labevents"].filter("charttime IS NULL")},
        "prescriptions": {
            "order_stay": _find_orphan_rows(
                tables["prescriptions"], stays, "icustay_id"
            )
        },
        "therapyevents": {
            "therapy_times": tables["therapyevents"].filter(
                "(endtime > starttime) IS NOT TRUE"
            )
        },
        "diagnoses_icd": {
            "diagnosis_code": _find_orphan_rows(
                tables["diagnoses_icd"], tables["d_icd_diagnoses"], "icd9_code"
            )
        },
    }


def _find_orphan_rows(df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose foreign key is null or has no match in ``parent_df``."""
    unmatched = salted_join(
        df.filter(f"{key} IS NOT NULL"), parent_df.select(key), [key], "left_anti"
    )
    return df.filter(f"{key} IS NULL").unionByName(unmatched)


def validate_sources(tables: Tables, store: Store) -> DataFrame:
    """Write invalid rows, tagged with the failed ``rule``, to ``invalid_<table>`` and count failures per rule."""
    failures = find_invalid_rows(tables)

    def union_failures(table: str) -> DataFrame:
        return union_by_name(
            df.withColumn("rule", F.lit(rule)) for rule, df in failures[table].items()
        )

    with store.commit("validation") as commit:
        invalid_tables = commit.replace_all(
            {f"invalid_{table}": partial(union_failures, table) for table in failures}
        )
    violations = union_by_name(df.select("rule") for df in invalid_tables.values())
    row_counts = union_by_name(
        aggregate_rows(
            tables[table],
            (
                {
                    "rule": literal(rule),
                    "table_name": literal(table),
                    "n_rows": "count(*)",
                }
                for rule in rules
            ),
        )
        for table, rules in failures.items()
    )
    failure_counts = violations.groupBy("rule").agg(F.count("*").alias("n_failed"))
    return row_counts.join(failure_counts, "rule", "left").fillna({"n_failed": 0})
