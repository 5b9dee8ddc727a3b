"""Corpus preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. Every stage except the last
preserves its input columns. IDs may be null or duplicated (see each operator), and empty input yields empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm.frames import pack_columns, unpack_columns
from wardlens.llm.language_id import fit_language_identifier, identify_languages
from wardlens.llm.line_dedup import remove_boilerplate_lines
from wardlens.llm.minhash import drop_near_duplicates
from wardlens.llm.packing import pack_documents, explode_packed_pieces
from wardlens.llm.queries import PACKING_TOKENIZER, read_table
from wardlens.llm.substring_dedup import remove_repeated_substrings
from wardlens.llm.token_ids import tokenizer_path
from wardlens.sources.scratch import new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or matches none of the corpus's labeled languages."""
    predictions = identify_languages(
        _split_operator_columns(docs), fit_language_identifier(docs)
    )
    return unpack_columns(
        predictions.filter("NOT rejected"), docs.columns, {"text": F.col("text")}
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources. Drop a document only if the removal leaves it blank."""
    return _apply_cleaned_text(
        docs,
        remove_boilerplate_lines(_split_operator_columns(docs, "source")),
        F.col("n_lines_removed") > 0,
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest ID in each connected component.

    Documents are linked at a Jaccard similarity of at least 0.8 on five-word shingles. Blank documents are kept.
    """
    return drop_near_duplicates(docs)


def strip_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated substrings of 200 bytes or more. Drop a document only if the removal leaves it blank."""
    return _apply_cleaned_text(
        docs,
        remove_repeated_substrings(_split_operator_columns(docs)),
        F.size("removed_spans") > 0,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents, including blank ones, into 2,048-token sequences.

    Return one row per document piece, with its token IDs and its position in the sequence.
    """
    pieces = explode_packed_pieces(
        pack_documents(docs, tokenizer_path(PACKING_TOKENIZER))
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("minhash_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", strip_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written to Parquet under ``output_dir`` and read back as the next stage's input.
    ``output_dir`` defaults to a new directory under the shared checkpoint directory.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs


def _split_operator_columns(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Select an operator's input columns and pack all non-text columns into a struct so it can't overwrite them."""
    return docs.select(
        "doc_id",
        "text",
        *required_columns,
        pack_columns([name for name in docs.columns if name != "text"]),
    )


def _apply_cleaned_text(
    docs: DataFrame, cleaned: DataFrame, is_changed: Column
) -> DataFrame:
    """Return the columns of ``docs`` with cleaned text and updated lengths, dropping rows that cleaning left blank."""
    outputs = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        outputs["n_chars"] = F.when(is_changed, length).otherwise(
            F.col("carried.n_chars")
        )
    return unpack_columns(
        cleaned.filter(~is_changed | F.col("text").rlike(r"\S")), docs.columns, outputs
    )
