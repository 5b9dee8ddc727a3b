"""Query tests on synthetic ICU stays with hand-calculated results. Stay n is the only stay of patient n."""

from collections import defaultdict

import duckdb
import pytest
from pyspark.errors import AnalysisException

from tests.support import hour, collect_sorted_rows, run_queries, write_sources
from wardlens.plans.cohort import exclusions, packets, queries, selection
from wardlens.plans.cohort.study import Study
from wardlens.sources.store import Store
from wardlens.sources.text_files import read_csv

SPECIMEN = 50800
LACTATE = 50813
FIO2 = 50816
PO2 = 50821
BILIRUBIN = 50885
ALBUMIN = 50862
HOURS_PER_YEAR = 365.242 * 24

TESTED_QUERIES = """
    suspected_infection arterial_gases first_day_gases first_day_labs first_day_vitals first_day_body_size
    first_day_coma_score first_day_oxygenation cohort_features mortality_flags organ_support vasopressor_episodes
    comorbidity_flags comorbidity_groups top_diagnoses definition_sensitivity mortality_by_exposure_bin
    table_demographics_printed report_tables hourly_stay_timeline
""".split()


class IcuDataBuilder:
    def __init__(self):
        self.tables = defaultdict(list)

    def add(self, table: str, n: int, **row) -> None:
        ids = dict.fromkeys(("subject_id", "hadm_id", "icustay_id"), n)
        self.tables[table].append(
            ids | dict.fromkeys(("row_id", "review_id"), len(self.tables[table])) | row
        )

    def stay(
        self, n: int, age: float = 50, dod: float | None = None, hours: float = 48
    ) -> None:
        self.add(
            "patients",
            n,
            gender="FM"[n % 2],
            dob=hour(-age * HOURS_PER_YEAR),
            dod=hour(dod),
        )
        self.add(
            "admissions",
            n,
            admittime=hour(0),
            dischtime=hour(240),
            admission_type="URGENT",
        )
        self.add(
            "icustays",
            n,
            intime=hour(0),
            outtime=hour(hours),
            first_careunit="MICU",
            sofa=2,
        )

    def order(self, n: int, offset: float, drug: str = "saline") -> None:
        self.add(
            "prescriptions",
            n,
            startdate=hour(offset),
            drug=drug,
            drug_type="MAIN",
            route="IV",
        )

    def gas(
        self,
        n: int,
        offset: float,
        *results: tuple[int, float],
        specimen: str | None = "ART",
    ) -> None:
        for itemid, value in ((SPECIMEN, None), *results):
            self.add(
                "labevents",
                n,
                charttime=hour(offset),
                itemid=itemid,
                value=specimen,
                valuenum=value,
            )

    def chart(self, n: int, offset: float, **values: float) -> None:
        for label, value in values.items():
            self.add(
                "chartevents", n, charttime=hour(offset), label=label, valuenum=value
            )

    def treat(
        self, n: int, therapy: str, start: float, end: float, rate: float | None = None
    ) -> None:
        self.add(
            "therapyevents",
            n,
            therapy=therapy,
            starttime=hour(start),
            endtime=hour(end),
            rate=rate,
        )

    def shock(
        self,
        n: int,
        po2: float,
        lactate: float | None = 2.0,
        drug: str = "vancomycin",
        **stay_kwargs,
    ) -> None:
        self.stay(n, **stay_kwargs)
        self.add("microbiologyevents", n, charttime=hour(0))
        self.order(n, 5, drug)
        self.treat(n, "ventilation", 0, 24)
        self.treat(n, "norepinephrine", 1, 3, rate=n / 100)
        self.gas(n, 2, (PO2, po2), (LACTATE, lactate))


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    builder = IcuDataBuilder()
    for n, offset in enumerate((-25, -24, 0, 72, 73), 1):
        builder.stay(n, dod={1: 720, 2: 721, 3: 240, 4: 48}.get(n))
        builder.add("microbiologyevents", n, charttime=hour(0))
        builder.order(n, offset)
    builder.stay(6)
    builder.add("microbiologyevents", 6, chartdate=hour(4))
    builder.order(6, 9)

    builder.stay(7)
    builder.add("icustays", 7, icustay_id=8, intime=hour(500))
    builder.gas(7, 1, (PO2, 90), (PO2, 95), (FIO2, 50))
    builder.gas(7, 5, (PO2, 80))
    builder.gas(7, 6, (PO2, 70))
    for offset, specimen in enumerate(("VEN", "art", None), 10):
        builder.gas(7, offset, (PO2, 40), specimen=specimen)
    builder.chart(7, 1, fio2=40)

    builder.stay(9, hours=2.5)
    for offset, value in {-7: 9, -6: 3, 24: 2, 25: 8}.items():
        builder.gas(
            9, offset, (LACTATE, value), (BILIRUBIN, value), (ALBUMIN, value - 2)
        )
    builder.chart(9, -1, heart_rate=200, height=160, weight=64)
    builder.chart(9, 1, heart_rate=60, urine=100, gcs_eye=1, weight=99)
    builder.chart(9, 7, gcs_motor=2)
    builder.chart(9, 24, heart_rate=90, urine=250, gcs_verbal=1)
    for record in (
        ("ventilation", 0.5, 10),
        ("ventilation", 18, 20),
        ("ventilation", 29, 99),
        ("dialysis", 90, 91),
    ):
        builder.treat(9, *record)
    for record in (
        ("norepinephrine", 0, 1, 0.1),
        ("dopamine", 0.5, 1.25, 9),
        ("norepinephrine", 2.25, 4, 0.3),
    ):
        builder.treat(9, *record)

    builder.shock(10, 100, lactate=None)
    builder.shock(11, 100, age=299.9, dod=48)
    builder.shock(12, 100, age=300.1)
    builder.shock(13, 75, drug="saline")
    builder.shock(14, 150, age=20, dod=48)
    builder.shock(15, 150, age=30, dod=48)
    builder.shock(16, 150, age=40)
    for code, condition in (("A", "liver_disease"), ("B", "lymphoma")):
        builder.add(
            "d_icd_diagnoses",
            0,
            icd9_code=code,
            short_title=condition,
            comorbidity=condition,
        )
    for n, code in (
        (9, "B"),
        (11, "A"),
        (11, "A"),
        (12, "A"),
        (12, "99731"),
        (14, "B"),
    ):
        builder.add("diagnoses_icd", n, icd9_code=code)
    builder.add("chart_reviews", 11, not_sepsis=0, source_pulm=1)
    builder.add("chart_reviews", 12, not_sepsis=0, source_pulm=0)
    notes = (
        (None, 11, "undated"),
        (4, 11, "seen"),
        (4, None, "seen"),
        (-20, None, "in"),
        (52, None, "out"),
    )
    for offset, hadm_id, text in notes:
        builder.add(
            "noteevents", 11, hadm_id=hadm_id, chartdate=hour(offset), text=text
        )
    return write_sources(tmp_path_factory.mktemp("ward"), builder.tables)


@pytest.fixture(scope="module")
def result(spark, folder):
    futures = run_queries(spark, folder, TESTED_QUERIES)

    def fetch_rows(query_name: str, condition: str, columns: str) -> list[tuple]:
        relation = (
            duckdb.from_arrow(futures[query_name].result())
            .filter(condition)
            .select(*columns.split())
        )
        return relation.order("ALL NULLS FIRST").fetchall()

    return fetch_rows


def test_suspected_infection_matches_any_order_from_24h_before_to_72h_after_culture(
    result,
):
    assert result(
        "suspected_infection",
        "icustay_id <= 7",
        "icustay_id culture_time atb_ontime infection",
    ) == [
        *[
            (1, hour(0), 0, 0),
            (2, hour(0), 1, 1),
            (3, hour(0), 0, 0),
            (4, hour(0), 1, 1),
            (5, hour(0), 0, 0),
        ],
        *[(6, hour(4), 1, 1), (7, None, 0, 0)],
    ]


def test_arterial_gases_join_to_all_stays_of_patient(result):
    expected_gases = [
        (stay, hour(offset), po2)
        for stay in (7, 8)
        for offset, po2 in ((1, 95), (5, 80), (6, 70))
    ]
    assert (
        result("arterial_gases", "subject_id = 7", "icustay_id charttime po2")
        == expected_gases
    )
    counts = result(
        "first_day_gases",
        "icustay_id BETWEEN 6 AND 9",
        "icustay_id abg_count lactate_max_firstday",
    )
    assert counts == [(6, None, None), (7, 3, None), (8, 3, None), (9, 4, 3)]


def test_first_day_values(result):
    assert result(
        "first_day_labs",
        "icustay_id = 9",
        "bilirubin_max_firstday albumin_min_firstday",
    ) == [(3, 1)]
    assert result(
        "first_day_vitals",
        "icustay_id = 9",
        "heart_rate_max heart_rate_mean urine_total",
    ) == [(90, 75, 350)]
    assert result(
        "first_day_body_size", "icustay_id = 9", "weight_firstday bmi_firstday"
    ) == [(64, 25)]
    assert result(
        "first_day_coma_score", "icustay_id = 9", "n_assessments gcs_min gcs_time"
    ) == [(3, 8, hour(7))]
    ratios = result(
        "first_day_oxygenation", "icustay_id = 7", "po2 fio2_source pao2fio2"
    )
    assert ratios == [(70, None, None), (80, "chart", 200), (95, "gas", 190)]


def test_cohort_flags(result):
    columns = "icustay_id flag_include flag_sepsis flag_shock noso_vap"
    flags = result("cohort_features", "icustay_id IN (6, 10, 11, 12)", columns)
    assert flags == [
        (6, 0, 1, 0, None),
        (10, 1, 1, 0, None),
        (11, 1, 1, 1, 0),
        (12, 1, 1, 1, 1),
    ]


def test_mortality_window_end_is_inclusive(result):
    deaths = result(
        "mortality_flags",
        "icustay_id <= 5",
        "icustay_id death_icu death_hosp death_thirtydays",
    )
    assert deaths == [
        (1, 0, 0, 1),
        (2, 0, 0, 0),
        (3, 0, 1, 1),
        (4, 1, 1, 1),
        (5, 0, 0, 0),
    ]


def test_organ_support(result):
    columns = "vent_first_duration vaso_firstday norepinephrine_duration norepinephrine_max_dose rrt"
    assert result("organ_support", "icustay_id IN (6, 9)", columns) == [
        (None, 0, 0, 0, 0),
        (19.5, 1, 2.75, 0.3, 1),
    ]
    assert result(
        "vasopressor_episodes", "icustay_id = 9", "episode_num duration_hours"
    ) == [(1, 1.25), (2, 1.75)]


def test_hourly_timeline_truncates_last_hour_at_outtime(result):
    hours = result(
        "hourly_stay_timeline",
        "icustay_id IN (8, 9)",
        "hour hour_start heart_rate vent_hours vaso_hours",
    )
    assert hours == [
        (0, hour(0), None, 0.5, 1),
        (1, hour(1), 60, 1, 0.25),
        (2, hour(2), 60, 0.5, 0.25),
    ]


def test_comorbidities(result):
    flags = result(
        "comorbidity_flags", "hadm_id IN (9, 10, 11)", "hadm_id lymphoma liver_disease"
    )
    assert flags == [(9, 1, 0), (10, None, None), (11, 0, 1)]
    columns = "icustay_id comorbidity_cancer comorbidity_liver"
    groups = result("comorbidity_groups", "icustay_id IN (9, 10, 11)", columns)
    assert groups == [(9, 1, 0), (10, 0, None), (11, 0, 1)]


def test_top_diagnoses_counts_rows_for_cohort_only(result):
    ranked = result("top_diagnoses", "true", "position icd9_code short_title label")
    assert ranked == [
        (1, "A", "liver_disease", "3 (50)"),
        (2, "99731", None, "1 (16.7)"),
        (3, "B", "lymphoma", "1 (16.7)"),
    ]


def test_antibiotics_only_definition_halves_odds_ratio(result):
    assert set(result("definition_sensitivity", "true", "ratio")) == {(2,), (4,)}


def test_death_ratio_is_null_for_single_outcome_bin(result):
    assert result("mortality_by_exposure_bin", "true", "bin_high death_ratio") == [
        (80, None),
        (100, 0.5),
        (150, 2 / 3),
    ]


def test_only_ages_above_300_are_reported_as_89(result):
    assert result(
        "table_demographics_printed", "position <= 3", "position level normo hyper p"
    ) == [
        (1, None, "3", "3", None),
        (2, None, "89.00 [69.50, 194.45]", "30.00 [25.00, 35.00]", "0.050"),
        (3, "M", "2 (66.7)", "1 (33.3)", "1.000"),
    ]


def test_report_tables_match_layouts(result):
    columns = "position section variable overall first_group second_group"
    assert result(
        "report_tables",
        "table_name = 'table_outcomes' AND position IN (1, 2, 3, 5)",
        columns,
    ) == [
        (1, None, "n", None, "3", "3"),
        (2, "Primary outcome", "death_icu", None, "1 (33.3)", "2 (66.7)"),
        (3, "Mortality", "death_hosp", None, "1 (33.3)", "2 (66.7)"),
        (
            5,
            "Length of stay",
            "los_icu",
            None,
            "2.00 [2.00, 2.00]",
            "2.00 [2.00, 2.00]",
        ),
    ]
    assert [
        row[1:]
        for row in result("report_tables", "table_name = 'table_survivors'", columns)[
            -2:
        ]
    ] == [
        (None, "norepinephrine_max_dose", "0.14 (0.02)", "0.14 (0.02)", "0.13 (0.02)"),
        (None, "norepinephrine_duration", "2.00 (0.00)", "2.00 (0.00)", "2.00 (0.00)"),
    ]
    biology = result(
        "report_tables", "table_name = 'table_biology'", "position section variable"
    )
    sections = [
        None,
        *["Arterial blood gases"] * 8,
        *["Chemistry"] * 7,
        *["Blood count and hemostasis"] * 4,
    ]
    assert [row[:2] for row in biology] == list(enumerate(sections, 1)) and biology[9][
        2
    ] == "bicarbonate_min_firstday"


def test_review_packets_and_worklist(spark, folder, tmp_path):
    packets_df = queries.review_packets(spark, folder, tmp_path)
    assert collect_sorted_rows(
        packets_df.filter("icustay_id <= 13").drop("subject_id", "hadm_id")
    ) == [
        (11, "done", 3, "3,1,0", "in\n\nseen\n\nundated"),
        (12, "incomplete", 0, None, None),
        (13, "open", 0, None, None),
    ]
    worklist_df = read_csv(spark, Store(spark, tmp_path).location(packets.WORKLIST))
    assert collect_sorted_rows(worklist_df, "icustay_id") == list(zip(range(12, 17)))


def test_exclusion_audit_covers_every_file_entry(spark, folder, tmp_path):
    (path := tmp_path / "list.txt").write_bytes(
        b"id\n 11 \r\n11\n\n011\n10\n-5\n+12\n13\r14\n9223372036854775808"
    )
    store = Store(spark, tmp_path / "out")
    assert collect_sorted_rows(
        exclusions.select_cohort_with_exclusions(
            Study.from_folder(spark, folder), store, str(path)
        )
    ) == [
        ("+12", None, 1, 0, "malformed"),
        ("-5", -5, 1, 0, "unknown_patient"),
        ("011", 11, 1, 1, "excluded"),
        ("10", 10, 1, 0, "not_in_cohort"),
        ("11", 11, 2, 1, "excluded"),
        ("13\r14", None, 1, 0, "malformed"),
        ("9223372036854775808", None, 1, 0, "malformed"),
        ("id", None, 1, 0, "malformed"),
    ]
    assert store.read(exclusions.DOUBTFUL_TABLE).count() == 5
    assert [
        row[2] for row in collect_sorted_rows(store.read("attrition_funnel"))[-2:]
    ] == [6, 5]
    queries.shock_cohort(spark, folder, tmp_path / "out", exclusion_file=str(path))
    exported = collect_sorted_rows(
        selection.read_exported_cohort(store, selection.SHOCK_EXPORT)
    )
    assert exported == collect_sorted_rows(store.read("shock_cohort")) and [
        row[0] for row in exported
    ] == [12, 13, 14, 15, 16]


def test_ad_hoc_sql_can_query_but_not_modify_cohort_views(spark, folder):
    query = "SELECT c.flag_shock, count(*) FROM sepsis_gases JOIN sepsis_cohort c USING (icustay_id) GROUP BY 1"
    assert collect_sorted_rows(
        queries.cohort_sql_extract(spark, folder, question=query)
    ) == [(0, 1), (1, 6)]
    with pytest.raises(AnalysisException):
        spark.sql("INSERT INTO sepsis_gases SELECT * FROM sepsis_gases")
