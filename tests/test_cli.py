import pyarrow.parquet as pq
import pytest

from tests.support import hour, make_source_table
from wardlens.cli import main
from wardlens.plans.catalog import QUERIES
from wardlens.sources.store import Store


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


@pytest.mark.parametrize("query", ["mortality_flags", "suspected_infection"])
def test_run_stores_result_as_queryable_table(
    spark, awkward_folder, tmp_path, capsys, query
):
    main(["--rows", "0", "run", query, awkward_folder, "--out", str(tmp_path)])
    main(["sql", f"SELECT 'stays: ' || count(*) FROM {query}", "--out", str(tmp_path)])
    assert (
        f"stays: {pq.read_metadata(f'{awkward_folder}/icustays.parquet').num_rows}"
        in capsys.readouterr().out
    )


def test_stream_and_load_labs_commands_ingest_feeds(spark, tmp_path, capsys):
    # Write one synthetic lab result to each feed.
    (tmp_path / "labevents.parquet").mkdir()
    lab_result = {
        "row_id": 1,
        "subject_id": 1,
        "itemid": 50821,
        "charttime": hour(0),
        "valuenum": 90,
    }
    pq.write_table(
        make_source_table("labevents", [lab_result]),
        tmp_path / "labevents.parquet" / "first.parquet",
    )
    (tmp_path / "labs.csv").write_text(
        "row_id,subject_id,itemid,charttime,value,valuenum,storetime\n1,1,1,NA,NA,NA,NA"
    )

    main(["stream", "daily_po2", str(tmp_path), "--out", str(tmp_path / "out")])
    main(["load-labs", str(tmp_path / "labs.csv"), "--out", str(tmp_path / "out")])

    assert Store(spark, tmp_path / "out").read("daily_po2").first().n_normo == 1
    assert "1 results are stored" in capsys.readouterr().out
