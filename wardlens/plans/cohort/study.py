"""Build cohorts on demand, directly from the source tables."""

from collections.abc import Collection, Iterable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators.joins import assemble_features
from wardlens.operators.skew import Split, plan_split
from wardlens.plans.cohort import exposure, reviews, rules
from wardlens.plans.cohort.columns import (
    ANALYSIS_COLUMNS,
    COHORT_COLUMNS,
    FEATURE_COLUMNS,
)
from wardlens.plans.concepts import bedside, diagnoses, gases, infection, labs, therapy
from wardlens.plans.concepts.gas_history import (
    HISTORY_MEASURES,
    count_and_extremes,
    first_day_po2,
    gas_history,
    aggregate_per_stay,
)
from wardlens.plans.concepts.stays import build_stay_profile
from wardlens.session import run_concurrently
from wardlens.sources.schemas import INFECTION_SOURCES
from wardlens.sources.scratch import pin
from wardlens.sources.tables import Tables


class Study:
    """Cohort builder that filters stays on the non-lab criteria first, then computes features for those that pass.

    Optional columns are computed only on request, so unneeded source tables are never read.
    To materialize every table for reuse, see ``selection.select_cohorts``.
    """

    def __init__(self, tables: Tables):
        self.tables = tables
        self.stays = tables["icustays"]

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Study":
        """Create a study from the source tables in ``data_dir``."""
        return cls(Tables.from_folder(spark, data_dir))

    @cached_property
    def gases(self) -> DataFrame:
        """Arterial blood gases per patient, with the four measures used by the study."""
        return pin(gases.patient_gases(self.tables["labevents"], HISTORY_MEASURES))

    @cached_property
    def _gas_split(self) -> Split:
        return plan_split(self.gases, ["subject_id"], "charttime")

    @cached_property
    def reviews(self) -> DataFrame:
        """The latest chart review for each stay."""
        return reviews.get_latest_reviews(self.tables["chart_reviews"])

    @cached_property
    def excluded_patients(self) -> DataFrame:
        """Patients excluded by chart review."""
        return reviews.excluded_patients(self.reviews)

    def candidates(
        self, predicate: str, excluded: DataFrame | None = None
    ) -> DataFrame:
        """Return potentially eligible stays that match ``predicate``, omitting those of ``excluded`` patients."""

        def screen_stays() -> DataFrame:
            stays = self._screening_facts(excluded).filter(
                f"{rules.ELIGIBLE_IGNORING_GASES} AND {predicate}"
            )
            return pin(stays if excluded is None else stays.filter(rules.NOT_RULED_OUT))

        # The next step needs the blood gases, so compute them concurrently.
        return run_concurrently(
            self.tables.spark, {"stays": screen_stays, "gases": lambda: self._gas_split}
        )["stays"]

    def features(self, columns: Collection[str] = FEATURE_COLUMNS) -> DataFrame:
        """Return all stays with their flags, the flags' inputs and the requested columns, such as ``ruled_out``."""
        excluded = self.excluded_patients if "ruled_out" in columns else None
        tasks = {
            "facts": lambda: self._screening_facts(excluded),
            "summaries": lambda: self._summaries(self.stays, columns),
        }
        screening_features, summaries = run_concurrently(
            self.tables.spark, tasks
        ).values()
        return rules.with_flags(
            assemble_features(screening_features, summaries, "icustay_id")
        )

    def described(
        self, candidates: DataFrame, columns: Collection[str] = ()
    ) -> DataFrame:
        """Add flags and the requested columns as ``features`` does, but only for ``candidates``."""
        return rules.with_flags(
            assemble_features(
                candidates, self._summaries(candidates, columns), "icustay_id"
            )
        )

    def sepsis_cohort(self, columns: Sequence[str] = COHORT_COLUMNS) -> DataFrame:
        """Return the requested columns for eligible sepsis stays."""
        return (
            self.described(self.candidates(rules.SEPSIS), columns)
            .filter(rules.IN_SEPSIS_COHORT)
            .select(*columns)
        )

    def shock_cohort(
        self, columns: Sequence[str] = COHORT_COLUMNS, excluded: DataFrame | None = None
    ) -> DataFrame:
        """Return the requested columns for eligible septic shock stays, after chart review exclusions."""
        return self.shock_stays(
            columns, self.excluded_patients if excluded is None else excluded
        )

    def shock_stays(
        self, columns: Sequence[str], excluded: DataFrame | None = None
    ) -> DataFrame:
        """Return the requested columns for eligible septic shock stays, ignoring chart review by default."""
        candidates = self.candidates(
            f"{rules.SEPSIS} AND {rules.ON_VASOPRESSORS}", excluded
        )
        return (
            self.described(candidates, columns).filter(rules.IN_SHOCK).select(*columns)
        )

    def analysis_cohort(self, columns: Iterable[str] = ANALYSIS_COLUMNS) -> DataFrame:
        """Return normoxic and hyperoxic shock stays with the requested columns, stay ID and exposure."""
        columns = list(
            dict.fromkeys(
                [*columns, "icustay_id", "admission_type", "twavg_po2", "hypero2"]
            )
        )
        return pin(
            exposure.with_report_labels(self.shock_cohort(columns)).filter(
                exposure.IN_EXPOSURE_GROUP
            )
        )

    def _screening_facts(self, excluded: DataFrame | None) -> DataFrame:
        tables, stays = self.tables, self.stays
        cultures = tables["microbiologyevents"]
        orders = tables["prescriptions"]
        tasks = {
            "profile": lambda: build_stay_profile(
                stays, tables["admissions"], tables["patients"]
            ),
            "support": lambda: therapy.organ_support(stays, tables["therapyevents"]),
            "infection": lambda: infection.suspected_infection(stays, cultures, orders),
        }
        if excluded is not None:
            tasks["review"] = lambda: reviews.ruled_out_stays(stays, excluded)
        profile, *summaries = run_concurrently(tables.spark, tasks).values()
        joined = assemble_features(profile, summaries, "icustay_id").fillna(
            therapy.NO_SUPPORT | infection.NO_INFECTION
        )
        return joined.withColumnRenamed("infection", "flag_infection")

    def _summaries(self, stays: DataFrame, columns: Collection[str]) -> list[DataFrame]:
        """Build the blood gas summary required by the cohort rules, plus any summary providing a requested column."""
        tables = self.tables
        lab_specs = [
            spec for name, spec in labs.LAB_COLUMN_SPECS.items() if name in columns
        ]

        def build_body_size() -> DataFrame:
            return bedside.first_day_body_size(
                bedside.Charts(stays, tables["chartevents"])
            )

        def build_comorbidities() -> DataFrame:
            flags = diagnoses.comorbidity_flags(
                tables["admissions"], tables["diagnoses_icd"], tables["d_icd_diagnoses"]
            )
            return diagnoses.join_to_stays(stays, diagnoses.comorbidity_groups(flags))

        def build_hospital_infections() -> DataFrame:
            return diagnoses.join_to_stays(
                stays, diagnoses.hospital_infection_flags(tables["diagnoses_icd"])
            )

        builders = {
            ("abg_count",): lambda: self._gas_summary(stays, columns),
            tuple(labs.LAB_COLUMN_SPECS): lambda: labs.first_day_labs(
                stays, tables["labevents"], lab_specs
            ),
            bedside.BODY_SIZE_COLUMNS: build_body_size,
            tuple(diagnoses.COMORBIDITY_GROUPS): build_comorbidities,
            tuple(diagnoses.HOSPITAL_INFECTIONS): build_hospital_infections,
            INFECTION_SOURCES: lambda: self.reviews.select(
                "icustay_id", *INFECTION_SOURCES
            ),
        }
        tasks = {
            names: build
            for names, build in builders.items()
            if {"abg_count", *columns}.intersection(names)
        }
        return list(run_concurrently(tables.spark, tasks).values())

    def _gas_summary(self, stays: DataFrame, columns: Collection[str]) -> DataFrame:
        required_columns = {
            *columns,
            *(
                mean
                for mean, name in exposure.CLASS_COLUMN_BY_MEAN.items()
                if name in columns
            ),
        }
        history = gas_history(stays, self.gases)
        weighted_aggs = exposure.weighted_means()
        if required_columns.intersection(weighted_aggs):
            history = exposure.with_weights(history, self._gas_split)
        aggregates = {
            name: expr
            for name, expr in (first_day_po2() | weighted_aggs).items()
            if name in required_columns
        }
        return exposure.with_classes(
            aggregate_per_stay(history, count_and_extremes() | aggregates)
        )
