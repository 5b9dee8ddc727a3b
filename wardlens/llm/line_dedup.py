"""Remove boilerplate lines that occur across many distinct sites, using only built-in Spark functions."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    pack_columns,
    column,
    document_key,
    add_salt,
    salted_join,
    salt_bitmask,
    prefilter_by_key,
    unpack_columns,
)
from wardlens.sources.scratch import pin

SKETCH_MARGIN_STD_ERRORS = 6

_LINE_KEY_COLUMNS = ("line_hash", "line_check")


def remove_boilerplate_lines(
    docs: DataFrame,
    min_sites: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
    sketch_bits: int = 10,
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` distinct sites, preserving all rows and columns.

    Adds or replaces ``n_lines`` and ``n_lines_removed``. Text is split on newlines, and lines are trimmed before
    comparison. Blank lines are always kept. Repeats within one site, including duplicate rows, count only once.
    Null sites don't count towards the threshold, but their documents are still cleaned. Null text stays null, and
    both null and empty texts have zero lines. IDs may be null or duplicated. Empty input produces empty output.

    Distinct sites per line are estimated with HyperLogLog sketches of ``2 ** sketch_bits`` registers, which merge
    map-side. Lines whose estimate is within the error margin of the threshold fall back to an exact count.
    """
    text = column(text_col).cast("string")
    site = column(site_col)
    keyed_docs = docs.select(
        *document_key(id_col, text_col),
        text.alias("text"),
        F.when(site.isNotNull(), F.xxhash64(site)).alias("site"),
        pack_columns([name for name in docs.columns if name != text_col]),
    )
    boilerplate_lines = _find_boilerplate_lines(
        pin(_hash_lines(keyed_docs)), min_sites, sketch_bits
    )
    removals = boilerplate_lines.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.collect_set("position").alias("removed")
    )
    joined = keyed_docs.join(removals, list(DOCUMENT_KEY_COLUMNS), "left").withColumn(
        "lines", F.split("text", "\n")
    )
    remaining_lines = F.expr(
        "transform(array_except(sequence(0, size(lines) - 1), removed), position -> lines[position])"
    )
    output_columns = {
        text_col: F.when(F.col("removed").isNull(), F.col("text")).otherwise(
            F.array_join(remaining_lines, "\n")
        ),
        "n_lines": F.when(F.col("text") != "", F.size("lines"))
        .otherwise(0)
        .cast("long"),
        "n_lines_removed": F.coalesce(F.array_size("removed"), F.lit(0)).cast("long"),
    }
    return unpack_columns(joined, docs.columns, output_columns)


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its position and a 96-bit hash instead of its text."""
    lines = docs.select(
        *DOCUMENT_KEY_COLUMNS,
        "site",
        F.posexplode(F.split("text", "\n")).alias("position", "line"),
    )
    trimmed = F.btrim("line", F.lit(" \t\r\f\v"))
    hashes = F.xxhash64(trimmed).alias("line_hash"), F.hash(trimmed).alias("line_check")
    return add_salt(
        lines.filter(trimmed != "").select(
            *DOCUMENT_KEY_COLUMNS, "site", "position", *hashes
        ),
        "document",
        "position",
    )


def _find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return all occurrences of lines that appear on at least ``min_sites`` distinct sites."""
    error_margin = math.ceil(
        min_sites * SKETCH_MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    )
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    approx_counts = lines.groupBy(*_LINE_KEY_COLUMNS).agg(
        estimate.alias("sites"), salt_bitmask()
    )
    candidates = pin(approx_counts.filter(F.col("sites") >= min_sites - error_margin))
    occurrences = pin(
        salted_join(
            prefilter_by_key(lines, candidates, "line_hash"),
            candidates,
            _LINE_KEY_COLUMNS,
        )
    )

    is_above_margin = F.col("sites") >= min_sites + error_margin
    borderline = occurrences.filter(~is_above_margin).drop("sites")
    per_site = borderline.groupBy(*_LINE_KEY_COLUMNS, "site").agg(salt_bitmask())
    exact_counts = per_site.groupBy(*_LINE_KEY_COLUMNS).agg(
        F.count("site").alias("sites"), F.bit_or("salts").alias("salts")
    )
    verified = salted_join(
        borderline, exact_counts.filter(F.col("sites") >= min_sites), _LINE_KEY_COLUMNS
    )
    return occurrences.filter(is_above_margin).unionByName(verified)
