"""Extract measurements from free-text notes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators.features import ReportField, extract_fields

_NUMBER = "[0-9]{1,3}"
_DECIMAL = rf"({_NUMBER}(?:\.[0-9]+)?)"

# Header fields of an echocardiogram report.
ECHO_FIELDS = {
    "study_time": ReportField(
        "Study time",
        "(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2})",
        "timestamp_ntz",
    ),
    "indication": ReportField("Indication", "(.+)", "string"),
    "height_cm": ReportField("Height (cm)", _DECIMAL, "double"),
    "weight_kg": ReportField("Weight (kg)", _DECIMAL, "double"),
    "bp_systolic": ReportField("BP (mmHg)", f"({_NUMBER})/{_NUMBER}", "int"),
    "bp_diastolic": ReportField("BP (mmHg)", f"{_NUMBER}/({_NUMBER})", "int"),
    "heart_rate": ReportField("Heart rate", f"({_NUMBER})", "int"),
    "image_quality": ReportField("Image quality", "(.+)", "string"),
}


def echo_report_fields(notes: DataFrame) -> DataFrame:
    """Parse the header fields of each echocardiogram note into typed columns."""
    reports = notes.filter(F.col("category").rlike(r"(?i)\A *echo *\z"))
    return extract_fields(reports, "text", ECHO_FIELDS).select(
        "row_id", "subject_id", "hadm_id", *ECHO_FIELDS
    )
