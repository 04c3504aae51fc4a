"""Reading the raw source tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loanlens.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table from ``root`` with its declared schema.

    Filters and projections applied later are pushed into the Parquet scan by
    Catalyst, so callers should not select columns eagerly here.
    """
    if name not in SCHEMAS:
        raise ValueError(f"unknown source table {name!r}; known: {sorted(SCHEMAS)}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> tuple[DataFrame, ...]:
    """Read several source tables; see :func:`read_table`."""
    return tuple(read_table(spark, root, n) for n in names)
