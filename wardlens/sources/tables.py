"""Access to source tables in Parquet files, a catalog, a JDBC database or existing DataFrames."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlens.session import run_concurrently
from wardlens.sources.files import verbatim
from wardlens.sources.jdbc import read_jdbc
from wardlens.sources.schemas import ALL_SCHEMAS, SCHEMAS


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong type."""


class Tables:
    """Lazily loaded source tables, accessed by name, as in ``tables["icustays"]``.

    Each table is loaded on first access, so only the tables a job reads need to exist.
    """

    def __init__(
        self,
        spark: SparkSession,
        scan: Callable[[str], DataFrame],
        stored_schema: Callable[[str], StructType] | None = None,
    ):
        self.spark = spark
        self._scan = scan
        self._stored_schema = stored_schema or (lambda name: scan(name).schema)
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Tables":
        """Load tables from ``<folder>/<name>.parquet``, which can be a file or a directory."""
        return cls(
            spark,
            scan=lambda name: spark.read.schema(ALL_SCHEMAS[name]).parquet(
                verbatim(table_path(folder, name))
            ),
            stored_schema=lambda name: spark.read.parquet(
                verbatim(table_path(folder, name))
            ).schema,
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> "Tables":
        """Load tables from a database in the session catalog."""
        return cls(spark, lambda name: spark.table(f"{database}.{name}"))

    @classmethod
    def from_jdbc(
        cls, spark: SparkSession, url: str, partitions: int = 16, **options: str
    ) -> "Tables":
        """Load tables over JDBC, using at most ``partitions`` connections per table."""
        return cls(
            spark,
            lambda name: read_jdbc(
                spark,
                url,
                name,
                _get_declared_schema(name).names[0],
                partitions,
                **options,
            ),
        )

    @classmethod
    def from_frames(
        cls, spark: SparkSession, dataframes: Mapping[str, DataFrame]
    ) -> "Tables":
        """Wrap existing DataFrames, keyed by table name."""
        return cls(spark, dataframes.__getitem__)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._scan(name).selectExpr(
                *_get_declared_schema(name).names
            )
        return self._opened[name]

    def check(self, names: Iterable[str] = tuple(SCHEMAS)) -> None:
        """Validate schemas without reading rows, raising a ``SchemaError`` that lists all missing or mistyped columns."""
        errors = []
        schemas = run_concurrently(
            self.spark, {name: partial(self._stored_schema, name) for name in names}
        )
        for name, schema in schemas.items():
            actual_types = {
                field.name.lower(): field.dataType.simpleString() for field in schema
            }
            for field in _get_declared_schema(name):
                expected = field.dataType.simpleString()
                actual = actual_types.get(field.name, "missing")
                if actual != expected:
                    errors.append(
                        f"{name}.{field.name} should be {expected} but is {actual}"
                    )
        if errors:
            raise SchemaError("; ".join(errors))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``folder`` and return them in the order given."""
    tables = Tables.from_folder(spark, folder)
    return [tables[name] for name in names]


def table_path(folder: str, name: str) -> str:
    """Return the Parquet path of a source table under ``folder``."""
    return f"{folder}/{name}.parquet"


def _get_declared_schema(name: str) -> StructType:
    return StructType.fromDDL(ALL_SCHEMAS[name])
