"""Mixing sources to target weights by Poisson replication.

Each source gets a target repetition rate. Each document's hash is a uniform
number, and the inverse of the Poisson distribution with that rate turns it into
the number of copies. So a run with the same seed gives the same mix, and a
source of any size is dealt with row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from loanlens.llm.storage import materialize

SMOOTHING = 0.7


def poisson_steps(rate: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2, ... copies, as far as they differ from one."""
    most = F.ceil(rate + 8 * F.sqrt(rate) + 12).cast("int")
    start = F.struct((-rate).alias("log"), F.array(F.exp(-rate)).alias("sums"))
    step = lambda done, k: F.struct(
        (done["log"] + F.log(rate / k)).alias("log"),
        F.array_append(done["sums"], F.element_at(done["sums"], -1) + F.exp(done["log"] + F.log(rate / k))).alias("sums"))
    return F.aggregate(F.sequence(F.lit(1), most), start, step, lambda done: done["sums"])


def source_rates(documents: DataFrame, weights: dict[str, float] | None = None, smoothing: float = SMOOTHING) -> DataFrame:
    """(source, rate): how often each source's documents should occur so that its share of characters is on target.

    Without ``weights`` a source's target share is its size to the power of
    ``smoothing``, so small sources gain on large ones. The mix as a whole keeps
    the size of the input. A null source is a source of its own. With
    ``weights`` those that aren't named get none.
    """
    sizes = documents.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).alias("size"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("size", F.lit(float(smoothing))))
    else:
        given = documents.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "source string, weight double")
        sizes = sizes.join(given, "source", "left").fillna(0.0, ["weight"])
    sizes = materialize(sizes)
    total = sizes.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    per_weight = total["size"] / total["weight"] if total["weight"] else 0.0
    return sizes.select("source", (F.col("weight") * per_weight / F.col("size")).alias("rate"))


def mix_sources(documents: DataFrame, weights: dict[str, float] | None = None, smoothing: float = SMOOTHING, seed: int = 0) -> DataFrame:
    """``documents`` (doc_id, text, source, ...) with each row as often as its source's rate asks, shuffled globally.

    All columns stay, in their order. Rows with equal doc_id get equal counts.
    An empty text counts as one character. An empty table stays empty.
    """
    steps = materialize(source_rates(documents, weights, smoothing).filter("rate > 0")
                        .select("source", poisson_steps(F.col("rate")).alias("steps")))
    chance = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    copies = F.size(F.filter("steps", lambda sums: sums < F.col("chance")))
    # each row travels as one column, so that its own columns may have any names
    chosen = (documents.select(F.struct("*").alias("row"), chance.alias("chance")).join(steps, F.col("row.source").eqNullSafe(F.col("source")))
              .select("row", copies.alias("copies")).filter("copies > 0")
              .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
              .select("row", F.xxhash64("row.doc_id", "copy", F.lit(seed + 1)).alias("order")))
    return chosen.repartition("order").sortWithinPartitions("order").select("row.*")
