"""Tests for the hourly timeline of a long synthetic stay with sparse events."""

from tests.support import hour, collect_sorted_rows, write_sources
from wardlens.plans.concepts import queries, timeline


def test_sorts_only_hours_with_changes(spark, tmp_path, monkeypatch):
    treatments = [
        ("ventilation", 0.5, 5000.25),
        ("dopamine", 2.25, 2.5),
        ("dopamine", 2.75, 4),
    ]
    treatments += [("vasopressin", 8998, 9500)]
    rows = {
        "icustays": [
            {"icustay_id": 1, "subject_id": 1, "intime": hour(0), "outtime": hour(9000)}
        ],
        "chartevents": [
            {
                "icustay_id": 1,
                "charttime": hour(7.5),
                "label": "heart_rate",
                "valuenum": 80,
            }
        ],
        "therapyevents": [
            {
                "icustay_id": 1,
                "therapy": therapy,
                "starttime": hour(start),
                "endtime": hour(end),
            }
            for therapy, start, end in treatments
        ],
    }
    original_scan, scan_row_counts = timeline.scan, []
    monkeypatch.setattr(
        timeline,
        "scan",
        lambda df, *args: scan_row_counts.append(df.count())
        or original_scan(df, *args),
    )

    timeline_df = queries.hourly_stay_timeline(spark, write_sources(tmp_path, rows))

    vent_hours = {0: 0.5, **dict.fromkeys(range(1, 5000), 1), 5000: 0.25}
    vaso_hours = {2: 0.5, 3: 1, 8998: 1, 8999: 1}
    assert collect_sorted_rows(
        timeline_df, "hour", "heart_rate", "vent_hours", "vaso_hours"
    ) == [
        (n, 80 if n >= 7 else None, vent_hours.get(n, 0), vaso_hours.get(n, 0))
        for n in range(9000)
    ]
    assert scan_row_counts == [6]
