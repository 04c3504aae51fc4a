"""Reading source tables from an operational database over JDBC.

The query runs as a derived table, split into ``num_partitions`` ranges of a
numeric, date or timestamp column so that executors read in parallel. A
caller-supplied fetch size bounds the rows each round trip carries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_sql_source(spark: SparkSession, url: str, query: str, partition_column: str | None = None,
                    lower_bound=None, upper_bound=None, num_partitions: int = 1,
                    fetch_size: int = 10_000, properties: dict | None = None) -> DataFrame:
    """Load the result of ``query`` with a partitioned parallel read.

    Without ``partition_column`` the read is a single task, suitable only for
    small dimension tables.
    """
    reader = (spark.read.format("jdbc").option("url", url)
              .option("dbtable", f"({query}) source_query").option("fetchsize", fetch_size))
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or num_partitions < 1:
            raise ValueError("a partitioned read needs bounds and a partition count")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", num_partitions))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
