"""Generate source tables that cover edge cases. All patients, values and notes are synthetic.

Timestamps fall on, or one microsecond either side of, every window boundary, and stays span a DST transition. The data
includes nulls, NaN, infinities, duplicates, orphaned foreign keys, and heavily skewed patient, admission and stay keys.
"""

import itertools
import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

from tests.support import START
from wardlens.plans.concepts.bedside import BEST_RESPONSES, VITAL_SIGNS
from wardlens.plans.concepts.diagnoses import CONDITIONS
from wardlens.plans.concepts.labs import LAB_ITEMS
from wardlens.sources.schemas import INFECTION_SOURCES

BOUNDARY_HOURS = (-30, -24, -10, -6, -4, 0, 2, 4, 6, 8, 12, 16, 20, 24, 30, 48, 72, 200)
EDGE_CASE_NUMBERS = (None, math.nan, math.inf, -math.inf, 0.0, -3.0)
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "NA",
    'say "no"',
    "a,b\\",
    "two\nlines",
    "cr\r\nlf\r",
    " é😀 ",
    "￮",
    "#1",
)
ICD9_CODES = (
    "0389",
    "038.9",
    "99731",
    " 99731",
    "99664",
    "99932",
    "99931",
    "V10",
    None,
    *(f"C{n}" for n in range(17)),
)
NOTE_LINES = (
    *(
        "Study time: 2207-03-08 02:30",
        "STUDY TIME: 2207-02-30 10:00",
        "Study time: 2207-03-04 24:00",
        "Study time:2207-3-4 1:05",
    ),
    *(
        "Indication:  fever: new\t ",
        "Indication:",
        " Indication: padded",
        "image quality: a b",
        "Image quality: NA",
    ),
    *(
        "Height (cm): 172.50",
        "Height (cm): 1720",
        "Height (cm): 172.",
        "Weight (kg): 080",
        "Weight (Kg): 70",
        "Weight (kg): ٧٠",
    ),
    *(
        "BP (mmHg): 120/80",
        "BP (mmHg): 120 / 80",
        "BP (mmHg): 120/8000",
        "Heart rate: 61",
        "Heart rate: 61\t",
        "see Heart rate: 99",
    ),
)


class _RecordGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.tables = defaultdict(list)
        self.ids = itertools.count(2**33)

    def add(self, table: str, copies: bool = False, **row) -> None:
        self.tables[table] += [row] * (self.usually(1, 2, 3) if copies else 1)

    def usually(self, default, *alternatives, odds: float = 0.06):
        return self.pick(alternatives) if self.random.random() < odds else default

    def number(self, low: float, high: float, digits: int = 1) -> float | None:
        return self.usually(
            round(self.random.uniform(low, high), digits), *EDGE_CASE_NUMBERS
        )

    def near(self, anchor: datetime, hours=BOUNDARY_HOURS) -> datetime | None:
        jitter = timedelta(microseconds=self.usually(0, -1, 1, odds=0.15))
        return self.usually(
            anchor + timedelta(hours=self.pick(hours)) + jitter, None, odds=0.03
        )

    def patient(self, admissions: int, stays: int, bulk: int) -> None:
        subject_id = next(self.ids)
        admit_time = START + timedelta(
            days=self.pick([0, 0, 1, 400, 2000]), hours=self.pick([0, 4, 6.5])
        )
        birth_date = admit_time - timedelta(
            days=self.usually(self.random.randrange(7000, 30000), 3000, 110000)
        )
        death_date = self.usually(
            None,
            *(admit_time + timedelta(days=days) for days in (-2, 1, 2, 3, 10, 30, 31)),
            odds=0.6,
        )
        if self.usually(True, False, odds=0.02):
            expire_flag = self.usually(int(death_date is not None), None, 0, 1)
            gender = self.usually(self.pick("FM"), None, "NA", "")
            self.add(
                "patients",
                subject_id=subject_id,
                gender=gender,
                dob=self.usually(birth_date, None),
                dod=death_date,
                expire_flag=expire_flag,
            )
        for admission_index in range(admissions):
            self.admission(
                subject_id,
                admit_time + timedelta(days=3 * admission_index),
                stays if admission_index == 0 else 1,
                bulk if admission_index == 0 else 1,
            )

    def admission(
        self, subject_id: int, admit_time: datetime, stays: int, bulk: int
    ) -> None:
        ids = {"subject_id": subject_id, "hadm_id": next(self.ids)}
        discharge_time = self.usually(
            admit_time + timedelta(days=round(self.random.expovariate(0.1), 1)),
            None,
            admit_time - timedelta(1),
        )
        admission_type = self.usually(
            self.pick(["EMERGENCY", "URGENT", "ELECTIVE"]),
            None,
            "NEWBORN",
            "urgent",
            "\\NA",
            odds=0.1,
        )
        if self.usually(True, False, odds=0.02):
            self.add(
                "admissions",
                **ids,
                admittime=admit_time,
                dischtime=discharge_time,
                admission_type=admission_type,
            )
        for _ in range(self.usually(6, 0) * bulk):
            self.add(
                "diagnoses_icd", copies=True, **ids, icd9_code=self.pick(ICD9_CODES)
            )
        text = self.pick(["\n", "\r\n", "\r"]).join(self.random.sample(NOTE_LINES, 8))
        category = self.usually("Echo", " ECHO ", "Echo\n", "Nursing", None, odds=0.3)
        self.add(
            "noteevents",
            **ids,
            row_id=next(self.ids),
            category=category,
            text=self.usually(text, None, ""),
        )
        for stay_index in range(stays):
            self.stay(
                ids,
                admit_time
                + timedelta(hours=12 * self.random.randrange(stay_index + 1)),
                bulk if stay_index == 0 else 1,
            )

    def stay(self, ids: dict, intime: datetime, bulk: int) -> None:
        ids = {**ids, "icustay_id": next(self.ids)}
        length_of_stay = timedelta(
            days=1 + round(self.random.expovariate(0.25), self.pick([0, 0, 2]))
        )
        self.add(
            "icustays",
            **ids,
            first_careunit=self.usually(
                self.pick(["MICU", "SICU"]), None, "CCU", "ccu", odds=0.1
            ),
            first_wardid=self.usually(self.pick([7, 12, 52]), None),
            intime=intime,
            outtime=self.usually(
                intime + length_of_stay,
                None,
                intime - length_of_stay,
                intime + timedelta(hours=12),
            ),
            **{
                score: self.usually(self.random.randrange(1, 16), None)
                for score in ("sofa", "sapsii", "apsiii")
            },
        )
        for batch in range(bulk):
            anchor = intime + timedelta(minutes=7 * batch)
            self.laboratory(ids["subject_id"], anchor)
            self.bedside(ids["icustay_id"], anchor)
            self.treatments(ids, intime + timedelta(hours=40 * batch))
        for _ in range(self.pick([0, 1, 1, 1, 1, 2, 3])):
            infection_flags = {
                name: self.usually(self.pick([0, 0, 1]), None, 9, odds=0.02)
                for name in INFECTION_SOURCES
            }
            review_fields = {
                "not_sepsis": self.usually(0, 1, None, -1) if bulk == 1 else 0,
                "reviewed_at": self.pick([None, START, intime]),
            }
            self.add(
                "chart_reviews",
                review_id=next(self.ids),
                **ids,
                **infection_flags,
                **review_fields,
            )

    def laboratory(self, subject_id: int, intime: datetime) -> None:
        def add_lab_event(
            itemid: int, charttime: datetime | None, **value_fields
        ) -> None:
            storetime = self.usually(
                datetime(self.pick([2207, 2213, 2214]), 1, 1), None
            )
            row = {
                "row_id": next(self.ids),
                "subject_id": subject_id,
                "charttime": charttime,
                "storetime": storetime,
            }
            self.add("labevents", copies=True, itemid=itemid, **row, **value_fields)

        baseline_po2 = self.pick([70, 95, 120, 120, 170, 250, 330])
        for _ in range(self.usually(5, 0, 1, odds=0.15)):
            sample_time = self.near(intime)
            for _ in range(self.usually(1, 0, 2, odds=0.15)):
                add_lab_event(
                    50800,
                    sample_time,
                    value=self.usually(
                        "ART", "VEN", "art", "ART ", "ABG", None, odds=0.15
                    ),
                )
            add_lab_event(
                50821,
                sample_time,
                valuenum=self.number(
                    baseline_po2 - 0.02, baseline_po2 + self.pick([0.02, 0.02, 40]), 2
                ),
            )
            for itemid, low, high in (
                (50813, 1.5, 6),
                (50818, 20, 70),
                (50820, 7, 7.7),
                (50816, 10, 150),
            ):
                add_lab_event(
                    self.usually(itemid, 50801, 50817, 50828, 50829),
                    sample_time,
                    valuenum=self.number(low, high, 2),
                )
            add_lab_event(
                self.usually(50807, 51400, 51401),
                sample_time,
                value=self.pick(EDGE_CASE_TEXTS),
                valuenum=self.usually(None, 1.0, odds=0.5),
            )
        for itemid in LAB_ITEMS.values():
            for hours in (BOUNDARY_HOURS, (-6, 2, 2, 24)):
                add_lab_event(
                    itemid,
                    self.near(intime, hours),
                    valuenum=self.number(0.5, self.pick([3, 14, 200])),
                )

    def bedside(self, icustay_id: int, intime: datetime) -> None:
        ranges = {
            **dict.fromkeys((*VITAL_SIGNS, "urine", "fio2", "Weight", None), (15, 110)),
            "weight": (71, 73),
        }
        for label in (*ranges, *BEST_RESPONSES, "height") * 3:
            value = self.number(
                *ranges.get(label, (1, BEST_RESPONSES.get(label, 1))), digits=0
            )
            self.add(
                "chartevents",
                copies=True,
                icustay_id=self.usually(icustay_id, None, 1, odds=0.02),
                charttime=self.near(intime),
                label=label,
                valuenum=(
                    self.usually(160.0, 172.005, *EDGE_CASE_NUMBERS, odds=0.3)
                    if label == "height"
                    else value
                ),
                struck_out=self.usually(0, 1, None, 2, odds=0.2),
            )

    def treatments(self, ids: dict, intime: datetime) -> None:
        for therapy, start_offsets, durations in (
            *[("ventilation", (-24, -6, 0, 24, 32, 60), (24, 30, 30))] * 3,
            *[("norepinephrine", BOUNDARY_HOURS, (2, 4, 8))] * 3,
            (
                self.pick(["dopamine", "vasopressin", "dialysis", "Dopamine", None]),
                (-1, 0, 24),
                (5,),
            ),
        ):
            start = self.near(intime, start_offsets)
            end = self.near(start or intime, self.usually(durations, (0, -1)))
            icustay_id = self.usually(ids["icustay_id"], None, 1, odds=0.02)
            self.add(
                "therapyevents",
                True,
                icustay_id=icustay_id,
                therapy=therapy,
                starttime=start,
                endtime=end,
                rate=self.number(0, 2),
            )
        for _ in range(3):
            time_fields = {
                "charttime": self.usually(self.near(intime), None),
                "chartdate": self.near(intime, (-48, -24, 4, 28)),
            }
            hadm_id = self.usually(ids["hadm_id"], None)
            organism = self.pick([None, None, "", " ", "MADE-UP GERM"])
            self.add(
                "microbiologyevents",
                True,
                subject_id=ids["subject_id"],
                hadm_id=hadm_id,
                org_name=organism,
                **time_fields,
            )
            self.add(
                "prescriptions",
                copies=True,
                hadm_id=ids["hadm_id"],
                icustay_id=self.usually(ids["icustay_id"], None, 1),
                startdate=self.near(intime),
                drug=self.pick(
                    [
                        "saline",
                        " VANCOmycin 1 g",
                        "x\nunasyn-sulbactam",
                        "amiKacin",
                        "cefa zolin",
                        None,
                    ]
                ),
                drug_type=self.usually("MAIN", "ADDITIVE", "BASE", None, odds=0.2),
                route=self.usually("IV", "PO/NG", "iv", "IV ", None, odds=0.2),
            )

    def loose_notes(self) -> None:
        """Add duplicate notes and notes that can only be matched to a stay by date."""
        for stay in self.tables["icustays"] * 4:
            midnight = stay["intime"].replace(hour=0, minute=0)
            self.add(
                "noteevents",
                row_id=next(self.ids),
                subject_id=stay["subject_id"],
                hadm_id=self.pick([stay["hadm_id"], None, None]),
                chartdate=self.near(
                    self.pick([midnight, stay["outtime"] or midnight]), (-24, 0, 0, 24)
                ),
                category=self.pick(["Nursing", None]),
                text=self.pick(EDGE_CASE_TEXTS[:5]),
            )


def generate_edge_case_records(
    num_patients: int = 400, seed: int = 0
) -> dict[str, list[dict]]:
    """Generate rows in random order for every source table, keyed by table name."""
    generator = _RecordGenerator(seed)
    for code, condition in zip(
        ICD9_CODES[::-1], (*CONDITIONS, None, None, "Lymphoma", None)
    ):
        if code is not None:
            groups = {
                "chapter": generator.pick(["A", "B", None]),
                "category": generator.pick(["x", "unmapped", None]),
            }
            generator.add(
                "d_icd_diagnoses",
                icd9_code=code,
                short_title="Made-up, é",
                comorbidity=condition,
                **groups,
            )
    generator.patient(admissions=10, stays=12, bulk=1)
    for _ in range(4):
        generator.patient(admissions=1, stays=2, bulk=25)
    for _ in range(num_patients):
        generator.patient(
            generator.usually(1, 0, 2, odds=0.2),
            generator.usually(1, 0, 3, odds=0.15),
            bulk=1,
        )
    generator.loose_notes()
    return {
        name: generator.random.sample(rows, len(rows))
        for name, rows in generator.tables.items()
    }
