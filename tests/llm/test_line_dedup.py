from tests.llm.corpora import run_reference_sql, make_documents_df, get_final_plan
from tests.support import assert_same_rows, get_data_dir, collect_sorted_rows
from wardlens.llm import queries
from wardlens.llm.line_dedup import remove_boilerplate_lines


def test_query_matches_reference_sql_without_python_udfs(spark):
    data_dir = get_data_dir("sf0.01")
    result = queries.line_dedup(spark, data_dir)
    assert_same_rows(result, run_reference_sql("line_dedup", data_dir))
    assert not any(
        keyword in get_final_plan(result) for keyword in ("Python", "Arrow", "Pandas")
    )


def test_edge_case_rows(spark):
    long_text = "\n".join(f"line {line_number}\nmenu" for line_number in range(30_000))
    rows = [
        (1, "menu\nown\n\nlocal", None, "a"),
        (1, "other text\n menu\r\n\nlocal", None, "a"),
        (2, "menu\n\ntwo sites", None, "b"),
        (2, "menu\n\ntwo sites", None, "b"),
        (None, "two sites\n\nmenu", None, "c"),
        (3, "two sites\nmenu", None, None),
        (4, None, None, "d"),
        (5, "", None, "e"),
        (6, "menu", None, "a"),
        (7, long_text, None, "a"),
    ]
    cleaned = remove_boilerplate_lines(make_documents_df(spark, rows), min_sites=3)
    assert collect_sorted_rows(
        cleaned, "doc_id", "text", "n_lines", "n_lines_removed", "digest"
    ) == [
        (None, "two sites\n", 3, 1, "extra"),
        (1, "other text\n\nlocal", 4, 1, "extra"),
        (1, "own\n\nlocal", 4, 1, "extra"),
        (2, "\ntwo sites", 3, 1, "extra"),
        (2, "\ntwo sites", 3, 1, "extra"),
        (3, "two sites", 2, 1, "extra"),
        (4, None, 0, 0, "extra"),
        (5, "", 0, 0, "extra"),
        (6, "", 1, 1, "extra"),
        (7, long_text.replace("\nmenu", ""), 60_000, 30_000, "extra"),
    ]


def test_threshold_is_exact_despite_sketch_error(spark):
    site_counts = range(100, 900, 5)
    texts = [
        "\n".join(f"on {site_count}" for site_count in site_counts if site < site_count)
        for site in range(900)
    ]
    rows = [(site, text, None, f"s{site}") for site, text in enumerate(texts)]
    cleaned = remove_boilerplate_lines(
        make_documents_df(spark, rows), min_sites=400, sketch_bits=7
    )
    assert cleaned.where("doc_id = 0").first().text.split("\n") == [
        f"on {site_count}" for site_count in range(100, 400, 5)
    ]


def test_empty_table(spark):
    assert remove_boilerplate_lines(make_documents_df(spark, [])).collect() == []
