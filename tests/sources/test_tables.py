from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    hour,
    collect_sorted_rows,
    make_source_df,
    make_source_table,
    write_sources,
)
from wardlens.session import run_concurrently, settings_applied
from wardlens.sources.files import compute_fingerprint
from wardlens.sources.loads import split_loads_by_range, split_loads_by_size
from wardlens.sources.scratch import pin, get_checkpoint_dir
from wardlens.sources.tables import SchemaError, Tables

# Synthetic patient records.
PATIENTS = [
    {"subject_id": 2**40 + n, "gender": "F", "dob": hour(6.5)} for n in range(8)
]


def test_schema_check_reports_all_missing_and_mistyped_columns(spark, tmp_path):
    data_dir = write_sources(tmp_path, {})
    Tables.from_folder(spark, data_dir).check()

    patients = make_source_table("patients", PATIENTS).drop_columns("dod")
    pq.write_table(
        patients.set_column(0, "subject_id", patients["subject_id"].cast("string")),
        tmp_path / "patients.parquet",
    )
    with pytest.raises(
        SchemaError,
        match="patients.subject_id should be bigint but is string; patients.dod .* missing",
    ):
        Tables.from_folder(spark, data_dir).check()


def test_reads_tables_from_dataframes_and_catalog(spark):
    patients_df = make_source_df(spark, "patients", PATIENTS)
    extra_column_df = patients_df.selectExpr("1 AS extra", "*")
    extra_column_df.createOrReplaceGlobalTempView("patients")
    for tables in (
        Tables.from_frames(spark, {"patients": extra_column_df}),
        Tables.from_catalog(spark, "global_temp"),
    ):
        tables.check(["patients"])
        assert_same_rows(tables["patients"], patients_df)


def test_jdbc_tables_are_read_in_parallel(spark, tmp_path):
    # Derby ships with Spark and runs as an embedded in-memory database.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:records;create=true"
    patients_df = make_source_df(spark, "patients", PATIENTS)
    patients_df.toDF(*map(str.upper, patients_df.columns)).write.jdbc(url, "patients")

    tables = Tables.from_jdbc(spark, url, partitions=4)

    tables.check(["patients"])
    assert_same_rows(tables["patients"], patients_df)
    assert tables["patients"].rdd.getNumPartitions() == 4


def test_intermediate_results_use_configured_checkpoint_dir(spark, tmp_path):
    with settings_applied(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with settings_applied(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert pin(spark.range(3)).count() == 3
    assert list(tmp_path.rglob("part-*"))
    assert spark.conf.get("spark.checkpoint.dir") in get_checkpoint_dir(spark)


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    fingerprints = []
    for name in ("a", "b", None):
        if name:
            Path(tmp_path / name).write_text(name)
        fingerprints.append(compute_fingerprint(spark, [str(tmp_path)]))
    assert fingerprints[0] != fingerprints[1] == fingerprints[2]


def test_split_loads_contain_each_row_exactly_once(spark):
    df = spark.createDataFrame([(n,) for n in (None, *range(9))], "id INT")
    assert [
        collect_sorted_rows(load)
        for load in split_loads_by_range(df, "id", [8, 2]).values()
    ] == [
        [(0,), (1,)],
        [(n,) for n in range(2, 8)],
        [(None,), (8,)],
    ]
    assert [load.count() for load in split_loads_by_size(df, "id", 2).values()] == [
        4,
        6,
    ]
    assert [
        load.count() for load in split_loads_by_size(df.limit(0), "id", 2).values()
    ] == [0]


def test_concurrent_jobs_inherit_local_properties_and_propagate_errors(spark):
    spark.sparkContext.setLocalProperty("purpose", "testing")
    assert run_concurrently(
        spark, {"job": lambda: spark.sparkContext.getLocalProperty("purpose")}
    ) == {"job": "testing"}
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, {"fine": lambda: 1, "broken": lambda: 1 / 0})
