"""File system helpers that work on any Hadoop-compatible file system."""

import hashlib
import re
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession


def _open(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def verbatim(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def iter_names_descending(spark: SparkSession, directory: str) -> Iterator[str]:
    """Lazily yield a directory's entry names in descending order, or nothing if it doesn't exist."""
    file_system, pattern = _open(spark, f"{verbatim(directory)}/*")
    for status in reversed(file_system.globStatus(pattern)):
        yield status.getPath().getName()


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It has no content, so it can't be partially written."""
    file_system, hadoop_path = _open(spark, path)
    file_system.create(hadoop_path, False).close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file."""
    file_system, hadoop_path = _open(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it doesn't exist."""
    file_system, hadoop_path = _open(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def list_files(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Recursively list each data file's ``path``, with a ``version`` that changes when the file is rewritten."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(map(verbatim, paths)))
    )
    return files.selectExpr(
        "path", "xxhash64(path, length, modificationTime) AS version"
    )


def compute_fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """Return a short hash that changes when a file under the paths is added, removed or rewritten."""
    summary = (
        list_files(spark, paths).selectExpr("count(*)", "bit_xor(version)").first()
    )
    return hashlib.sha256(repr(tuple(summary)).encode()).hexdigest()[:12]
