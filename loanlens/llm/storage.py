"""Intermediate tables and plain files in the cluster's shared folder."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from loanlens.session import materialize, new_location

__all__ = ["materialize", "new_location", "open_folder", "connected", "numbered"]


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder named by a URI or a plain path."""
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def connected(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each node: (node, root) for every node in ``links`` (a, b).

    Every round points each node at the smallest label among its neighbours and
    then at that label's own label, so that chains shorten by half. Each round
    is a table in the shared folder; only a count of changes reaches the driver.
    """
    both = materialize(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("root")))
    while True:
        near = (both.join(labels.select(F.col("node").alias("b"), "root"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("root").alias("seen")))
        step = labels.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "seen").alias("root"))
        hop = labels.select(F.col("node").alias("root"), F.col("root").alias("next"))
        after = materialize(step.join(hop, "root").select("node", "old", F.least("root", "next").alias("root")))
        if after.filter("root < old").isEmpty():
            return after.select("node", "root")
        labels = after.select("node", "root")


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with ``number``, their place from 1 on in the given order, which should tell them apart.

    Rows are dealt by ranges of the order. Each range is numbered by itself and
    moved on by the sizes of those before, so no task sees all rows.
    """
    rows = materialize(rows)  # finding the ranges reads them once more
    dealt = materialize(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("range").agg(F.count(F.lit(1)).alias("size")).select("range", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return dealt.join(F.broadcast(sizes), "range").select(*rows.columns, (place + F.col("before")).alias("number"))
