import itertools
import math
from datetime import datetime

import pytest

from tests.support import assert_same_rows, hour, collect_sorted_rows
from wardlens.sources.literals import create_literal_df
from wardlens.sources.text_files import read_csv, read_id_list, write_csv, write_id_list

# Synthetic strings covering every short combination of CSV special characters.
FRAGMENTS = (
    "",
    " ",
    '"',
    ",",
    "\\",
    "\n",
    "\r",
    "NA",
    "#",
    "\t",
    "\0",
    "é😀",
    "\N{ZERO WIDTH NO-BREAK SPACE}",
)
TEXTS = [
    None,
    "x" * 100_000,
    *sorted(
        {"".join(fragments) for fragments in itertools.product(FRAGMENTS, repeat=3)}
    ),
]


@pytest.mark.parametrize("columns", [("id", "text"), ("text", "id")])
def test_csv_round_trip_preserves_strings(spark, tmp_path, columns):
    df = create_literal_df(spark, enumerate(TEXTS), "id INT, text STRING").select(
        *columns
    )
    write_csv(df, str(tmp_path / "out"), escape_na=True)
    actual_df = read_csv(spark, str(tmp_path / "out"), df.schema, escape_na=True)
    assert dict(actual_df.select("id", "text").collect()) == dict(enumerate(TEXTS))


def test_csv_round_trip_preserves_numeric_and_timestamp_precision(spark, tmp_path):
    numbers = [
        0.1 + 0.2,
        5e-324,
        -1.7976931348623157e308,
        math.inf,
        -math.inf,
        math.nan,
        None,
    ]
    timestamps = [
        hour(6.5),
        datetime(1500, 1, 1),
        datetime(9999, 12, 31, 23, 59, 59, 999_999),
        None,
    ]
    rows = [
        (2**62 + n, *pair)
        for n, pair in enumerate(itertools.product(numbers, timestamps))
    ]
    df = create_literal_df(spark, rows, "id BIGINT, number DOUBLE, time TIMESTAMP_NTZ")
    write_csv(df, str(tmp_path / "out"))
    assert_same_rows(read_csv(spark, str(tmp_path / "out"), df.schema), df, tolerance=0)


def test_read_csv_infers_schema(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(
        b'id,time,text\r\n1,2207-03-08 02:30:00,NA\r\n2,NA,"a""b"\r\n'
    )
    df = read_csv(spark, str(tmp_path / "in.csv"), line_separator="\r\n")
    assert df.dtypes == [("id", "int"), ("time", "timestamp_ntz"), ("text", "string")]
    assert collect_sorted_rows(df) == [(1, hour(6.5), None), (2, None, 'a"b')]


@pytest.mark.parametrize(
    "content", ["a,b\n1,x\n", "b,a\n1,2\n"], ids=["wrong type", "wrong header"]
)
def test_read_csv_rejects_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "in.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path / "in.csv"), "a INT, b INT").collect()


def test_read_id_list_skips_invalid_lines_and_keeps_duplicates(spark, tmp_path):
    write_id_list(
        spark.createDataFrame([(2**40,), (None,)], "id BIGINT"),
        "id",
        str(tmp_path / "ids"),
    )
    (tmp_path / "ids" / "by_hand.txt").write_bytes(
        b"subject_id\r\n 12 \r\n\r\n12\r\n1.5\r\n7x\r\n"
    )
    assert collect_sorted_rows(read_id_list(spark, str(tmp_path / "ids"), "id")) == [
        (12,),
        (12,),
        (2**40,),
    ]
