"""Read and write CSV files and ID lists for exchange with statistics packages and spreadsheets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wardlens.sources.files import verbatim

# Header row, NA for null, quotes escaped by doubling, and microsecond timestamps without a time zone.
CSV_DIALECT = {
    "header": True,
    "nullValue": "NA",
    "escape": '"',
    # Defaults to the NUL character, which the reader would then strip from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Multiline CSV files are not splittable, so cap the file size to allow parallel reads.
ROWS_PER_FILE = 1_000_000


def write_csv(
    df: DataFrame, path: str, escape_na: bool = False, compression: str | None = None
) -> None:
    """Write CSV files to a new directory, with an optional ``compression`` codec (e.g. gzip) that ``read_csv`` detects.

    The literal string ``NA`` is read back as null unless both writer and reader set ``escape_na``,
    which prefixes it with a backslash in the file.
    """
    if escape_na:
        df = _replace_in_string_columns(df, r"\A(\\*NA)\z", r"\\$1")
    writer = df.write.options(
        **CSV_DIALECT, timestampNTZFormat=TIME_FORMAT, maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.csv(path, compression=compression)


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: str | StructType | None = None,
    escape_na: bool = False,
    malformed_column: str | None = None,
    line_separator: str = "\n",
) -> DataFrame:
    """Read CSV files whose header matches the schema, inferring the schema if none is given.

    A malformed record fails the job unless ``malformed_column`` names a column to hold its raw text.
    """
    path = [
        verbatim(input_path)
        for input_path in ([path] if isinstance(path, str) else path)
    ]
    reader = spark.read.options(**CSV_DIALECT).options(
        multiLine=True, lineSep=line_separator, mode="FAILFAST"
    )
    if schema is None:
        schema = _infer_schema(spark, path, line_separator)
    fields = list(StructType.fromDDL(schema) if isinstance(schema, str) else schema)
    if malformed_column:
        fields.append(StructField(malformed_column, StringType()))
        reader = reader.options(
            mode="PERMISSIVE", columnNameOfCorruptRecord=malformed_column
        )
    df = reader.csv(path, StructType(fields), enforceSchema=False)
    return _replace_in_string_columns(df, r"\A\\(\\*NA)\z", "$1") if escape_na else df


def _infer_schema(
    spark: SparkSession, paths: list[str], line_separator: str
) -> StructType:
    inferred_df = spark.read.options(**CSV_DIALECT).csv(
        paths, multiLine=True, lineSep=line_separator, inferSchema=True
    )
    timestamp_columns = [
        name for name, dtype in inferred_df.dtypes if dtype == "timestamp"
    ]
    return inferred_df.withColumns(
        {name: inferred_df[name].cast("timestamp_ntz") for name in timestamp_columns}
    ).schema


def _replace_in_string_columns(
    df: DataFrame, pattern: str, replacement: str
) -> DataFrame:
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {
            name: F.regexp_replace(df[name], pattern, replacement)
            for name in string_columns
        }
    )


def write_id_list(ids: DataFrame, column: str, path: str) -> None:
    """Write the non-null IDs to text files in a new directory, one per line."""
    ids.select(F.col(column).cast("string")).dropna().write.text(path)


def read_list_entries(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Read a manually maintained list, returning each trimmed, non-blank line as ``entry`` and its ID as ``column``.

    Accepts LF and CRLF line endings. The ID is null unless the entry is digits with an optional minus and fits a BIGINT.
    """
    lines = spark.read.text(verbatim(path), lineSep="\n")
    entries = lines.select(
        F.trim(F.regexp_replace("value", r"\r\z", "")).alias("entry")
    ).filter("entry != ''")
    return entries.withColumn(
        column,
        F.when(
            F.col("entry").rlike(r"\A-?[0-9]+\z"), F.col("entry").try_cast("bigint")
        ),
    )


def read_id_list(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Return the valid IDs parsed by ``read_list_entries``."""
    return read_list_entries(spark, path, column).select(column).dropna()
