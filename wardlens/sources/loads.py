"""Split a backlog into loads and track processed files, so that an incremental job reads each only once."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.sources.files import list_files
from wardlens.sources.literals import create_literal_df
from wardlens.sources.store import Commit, Store

APPLIED_FILES = "applied_files"


class PendingFiles:
    """The files under a path that a named load hasn't applied to a store yet. A rewritten file counts as new."""

    def __init__(self, store: Store, path: str, load_name: str):
        files = list_files(store.spark, [path]).withColumn("load", F.lit(load_name))
        if store.exists(APPLIED_FILES):
            files = files.join(store.read(APPLIED_FILES), files.columns, "left_anti")
        new_files = files.collect()
        self._record = create_literal_df(store.spark, new_files, files.schema)
        self.paths: list[str] = sorted(file.path for file in new_files)

    def record(self, commit: Commit) -> None:
        """Mark the files as applied, in the same commit that writes their data."""
        commit.merge(APPLIED_FILES, self._record, ["load", "path"])


def split_loads_by_range(
    df: DataFrame, column: str, boundaries: Sequence[object]
) -> dict[str, DataFrame]:
    """Split rows into labelled loads by column range. Each boundary starts a load, and nulls go in the last one."""
    if not boundaries:
        return {f"all {column}": df}
    value = F.col(column)
    data_type = df.schema[column].dataType
    is_below = {
        boundary: value < F.lit(boundary).cast(data_type)
        for boundary in sorted(boundaries)
    }
    first, last = min(is_below), max(is_below)
    return {
        f"{column} before {first}": df.filter(is_below[first]),
        **{
            f"{column} from {low} before {high}": df.filter(
                ~is_below[low] & is_below[high]
            )
            for low, high in pairwise(is_below)
        },
        f"{column} from {last}": df.filter(~is_below[last] | value.isNull()),
    }


def split_loads_by_size(
    df: DataFrame, id_column: str, n_loads: int
) -> dict[str, DataFrame]:
    """Split rows into at most ``n_loads`` loads of roughly equal size, by ascending id."""
    boundaries = (
        df.approxQuantile(id_column, [i / n_loads for i in range(1, n_loads)], 0.01)
        if n_loads > 1
        else []
    )
    return split_loads_by_range(
        df, id_column, [int(boundary) for boundary in boundaries]
    )
