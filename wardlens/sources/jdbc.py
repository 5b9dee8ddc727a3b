"""Parallel JDBC reads of relational database tables."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    id_column: str,
    partitions: int = 16,
    **options: str,
) -> DataFrame:
    """Read a table in ``partitions`` ranges of a numeric id column, querying the database for its bounds.

    Timestamps are read without a time zone. ``options`` are passed to Spark's JDBC source.
    """

    def build_reader() -> DataFrameReader:
        return (
            spark.read.format("jdbc")
            .options(url=url, preferTimestampNTZ=True, fetchsize=10_000)
            .options(**options)
        )

    bounds_query = f"SELECT MIN({id_column}) AS least_id, MAX({id_column}) AS greatest_id FROM {table}"
    min_id, max_id = build_reader().option("query", bounds_query).load().first()
    reader = build_reader().option("dbtable", table)
    if min_id is not None:
        reader = reader.options(
            partitionColumn=id_column,
            lowerBound=min_id,
            upperBound=max_id,
            numPartitions=partitions,
        )
    return reader.load()
