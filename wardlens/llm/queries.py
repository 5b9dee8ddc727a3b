"""Queries that run each operator on a full corpus table with production settings."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm.exact_dedup import mark_exact_duplicates
from wardlens.llm.html_text import extract_main_text
from wardlens.llm.language_id import fit_language_identifier, identify_languages
from wardlens.llm.line_dedup import remove_boilerplate_lines
from wardlens.llm.minhash import SimilarityConfig, near_duplicate_components
from wardlens.llm.packing import pack_documents, explode_packed_pieces
from wardlens.llm.piece_model import PieceModel
from wardlens.llm.sentence_pieces import decode_pieces, encode_pieces
from wardlens.llm.sharding import assign_shards
from wardlens.llm.substring_dedup import remove_repeated_substrings
from wardlens.llm.token_ids import tokenizer_path
from wardlens.llm.top_k import all_finite, top_inner_products
from wardlens.sources.tables import table_path

PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, sf_dir: str, name: str = "documents") -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(table_path(sf_dir, name))


def load_reference_sql(name: str) -> str:
    """Load the equivalent DuckDB SQL for the named query, which tests use to check its results."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text("utf-8")


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of all documents, training on 75% of them and holding out the rest to measure accuracy."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, sf_dir).select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    predictions_df = identify_languages(
        docs.drop("lang"), fit_language_identifier(docs.filter("NOT held_out"))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces_df = explode_packed_pieces(
        pack_documents(read_table(spark, sf_dir), tokenizer_path(PACKING_TOKENIZER))
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a slot in one of 24 shards of roughly equal byte size.

    Identical texts go to the same shard, unless there are enough copies to overfill it by more than 10%.
    """
    docs = read_table(spark, sf_dir).withColumn(
        "text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    )
    sharded_df = assign_shards(docs, 24, carry=["text_crc32"], max_overfill=0.1)
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_metric,
        "shard",
        "slot",
        grown_shard,
        "n_tokens",
    )


def inner_product_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 5 other embeddings by inner product for every 50th one, quantising components in steps of 1/256."""
    vectors_df = read_table(spark, sf_dir, "embeddings").filter(
        all_finite(F.col("embedding"))
    )
    quantised = F.transform(
        "embedding", lambda value: F.floor(256 * value.cast("double"))
    )
    vectors_df = vectors_df.select("vec_id", quantised.alias("embedding"))
    top_k_df = top_inner_products(
        vectors_df.filter(F.col("vec_id") % 50 == 0), vectors_df, 5
    )
    return top_k_df.withColumnRenamed("item_id", "vec_id")


def html_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main article text from each HTML page."""
    pages_df = extract_main_text(read_table(spark, sf_dir, "pages"))
    return pages_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines, those found in five or more sources, from each document."""
    docs = read_table(spark, sf_dir).select("doc_id", "source", "text")
    return remove_boilerplate_lines(docs).select(
        "doc_id", "text", "n_lines", "n_lines_removed"
    )


def minhash_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate component, using 4-word shingles and a 0.8 similarity threshold."""
    return near_duplicate_components(
        read_table(spark, sf_dir), SimilarityConfig(shingle_words=4)
    )


def sentencepiece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each document to piece ids and check whether decoding restores the original text."""
    model = PieceModel.read(tokenizer_path(PIECE_MODEL))
    encoded_df = encode_pieces(
        read_table(spark, sf_dir).select("doc_id", "text"), model
    )
    return decode_pieces(encoded_df, model, text_col="decoded").select(
        "doc_id",
        "ids",
        F.coalesce(F.array_size("ids"), F.lit(0)).cast("long").alias("n_tokens"),
        F.col("decoded").eqNullSafe(F.col("text")).alias("restored"),
    )


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document removal counts and a hash of the remaining text."""
    docs = read_table(spark, sf_dir).select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    )
    removed_bytes = F.aggregate(
        "removed_spans.size", F.lit(0).cast("long"), lambda acc, size: acc + size
    )
    return remove_repeated_substrings(docs, 200, whole_characters=False).select(
        "doc_id",
        (F.octet_length("text") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring ASCII case."""
    return mark_exact_duplicates(read_table(spark, sf_dir))
