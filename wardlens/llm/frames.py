"""Shared DataFrame helpers for identifying rows and joining on skewed keys."""

import pickle
from collections.abc import Sequence

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.expressions import quoted

DOCUMENT_KEY_COLUMNS = ("document", "digest")
NUM_SALTS = 64
PREFILTER_WORDS = 1 << 18


def column(name: str) -> Column:
    """Reference an input column, quoting its name to allow special characters."""
    return F.col(quoted(name))


def id_column(name: str) -> Column:
    """Cast an input ID column to long and alias it as ``id``, as the operators expect."""
    return column(name).cast("long").alias("id")


def text_column(name: str) -> Column:
    """Return an input column as ``text`` for character-level operators, replacing invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(column(name).cast("string")).alias("text")


def document_key(id_col: str, text_col: str) -> list[Column]:
    """Build the non-null ``DOCUMENT_KEY_COLUMNS``, which distinguish texts even when IDs are null or duplicated."""
    return [
        F.coalesce(id_column(id_col), F.lit(0)).alias("document"),
        F.hash(column(id_col), column(text_col)).alias("digest"),
    ]


def pack_columns(column_names: Sequence[str]) -> Column:
    """Pack passthrough columns into the ``carried`` struct to avoid name collisions with an operator's own columns."""
    return F.struct(*map(column, column_names)).alias("carried")


def unpack_columns(
    df: DataFrame, column_names: Sequence[str], outputs: dict[str, Column]
) -> DataFrame:
    """Select the passthrough columns followed by ``outputs``. An output replaces any column with the same name."""
    columns = {
        name.lower(): F.col("carried").getField(name).alias(name)
        for name in column_names
    }
    return df.select(
        *(
            columns
            | {name.lower(): value.alias(name) for name, value in outputs.items()}
        ).values()
    )


def share(df: DataFrame, value: object) -> Broadcast:
    """Broadcast a bounded-size value with its class definitions, so they don't need to be installed on executors."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return df.sparkSession.sparkContext.broadcast(CloudpickleWrapper())


def add_salt(df: DataFrame, *hash_cols: str) -> DataFrame:
    """Add the ``salt`` column that ``salted_join`` uses to distribute a key's rows across partitions."""
    return df.withColumn(
        "salt", F.pmod(F.xxhash64(*hash_cols), F.lit(NUM_SALTS)).cast("int")
    )


def salt_bitmask() -> Column:
    """Aggregate the salt values present in a group into the ``salts`` bitmask."""
    return F.expr("bit_or(shiftleft(1L, salt))").alias("salts")


def salted_join(
    salted_df: DataFrame, aggregated_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner join salted rows to their per-group aggregates, which must include ``salt_bitmask``.

    Each aggregate row is replicated only for the salts in its group, so small groups add no overhead while a hot key
    is spread over ``NUM_SALTS`` tasks. Both sides are plain shuffles, which adaptive query execution can split further.
    """
    exploded_salts = F.expr(
        f"""explode(CASE WHEN bit_count(salts) = 1 AND salts > 0 THEN array(bit_count(salts - 1))
        ELSE filter(sequence(0, {NUM_SALTS - 1}), bit -> getbit(salts, bit) = 1) END)"""
    )
    return salted_df.join(
        aggregated_df.withColumn("salt", exploded_salts).drop("salts"),
        [*join_keys, "salt"],
    )


def prefilter_by_key(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose key is not in ``keys_df``, without shuffling ``df``. An exact join must follow.

    Broadcasts a Bloom filter of at most ``PREFILTER_WORDS`` rows. The false positive rate rises as the filter fills.
    """
    word_index = F.pmod(F.xxhash64(key), F.lit(PREFILTER_WORDS))
    mask = F.expr(
        f"shiftleft(1L, hash({key})) | shiftleft(1L, shiftright(hash({key}), 6))"
    )
    bloom_filter = keys_df.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(mask).alias("sieve_bits")
    )
    might_contain = (word_index == F.col("sieve_word")) & (
        mask.bitwiseAND(F.col("sieve_bits")) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")
