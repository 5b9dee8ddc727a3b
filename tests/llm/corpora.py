"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from functools import cache

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_data_dir
from wardlens.llm.queries import load_reference_sql
from wardlens.sources.literals import create_literal_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that collide with the operators' own columns, plus one that requires quoting.
CONFLICTING_COLUMNS = "id carried digest document key salt group root size shard kept score rejected ids n_lines odd.name".split()


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` rows, adding all ``CONFLICTING_COLUMNS``."""
    padded_rows = [
        (*row, *[None] * (4 - len(row)), None if row[1] is None else len(row[1]))
        for row in rows
    ]
    docs = create_literal_df(spark, padded_rows, DOCUMENTS_SCHEMA).repartition(
        num_partitions
    )
    return docs.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate a string of random words, about 10% of which end with a period."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) + "." * (rng.random() < 0.1)
        for _ in range(num_words)
    )
    return " ".join(words)


@cache
def stored(table: str = "documents", scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{get_data_dir(scale)}/{table}.parquet").to_pylist()


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(load_reference_sql(query_name)).to_arrow_table()


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
