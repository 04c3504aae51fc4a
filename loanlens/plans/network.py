"""Ranking of agents by the volume that reaches them through the loans they share."""

from __future__ import annotations

from math import inf

from pyspark.sql import DataFrame, functions as F

from loanlens.session import materialize

PASSED_ON = 0.85
TOLERANCE = 1e-7
ROUNDS_A_TABLE = 4


def agent_links(pairs: DataFrame) -> DataFrame:
    """For every two linked agents, in both directions: (agent, other, part of the other's shared volume)."""
    linked = pairs.filter("one != two")
    ways = linked.select(F.col("one").alias("agent"), F.col("two").alias("other"), "volume").unionByName(
        linked.select(F.col("two").alias("agent"), F.col("one").alias("other"), "volume"))
    weights = ways.groupBy("agent", "other").agg(F.sum("volume").cast("double").alias("weight"))
    totals = ways.groupBy("other").agg(F.sum("volume").cast("double").alias("total"))
    return weights.join(totals.hint("merge"), "other").select("agent", "other", (F.col("weight") / F.col("total")).alias("part"))


def standings(links: DataFrame, passed_on: float = PASSED_ON, tolerance: float = TOLERANCE) -> DataFrame:
    """Solve standing(a) = 1 + passed_on * sum of part * standing(other): (agent, standing), linked agents only.

    Rounds are those of Chebyshev's semi-iteration, which needs about a third of
    the rounds of plain repetition. It fits because links weigh the same in both
    directions, so that all eigenvalues are real. Once no equation is off by more
    than ``tolerance``, no standing is off by more than that part of itself. Every
    few rounds are one job, whose result is written as a table. Its joins are merge
    joins, as a broadcast in every round would pass all agents through the driver
    again and again.
    """
    # an agent's own row travels with its links, so a round reads the last one once
    own = links.select("agent").distinct().select("agent", F.col("agent").alias("other"), F.lit(None).cast("double").alias("part"))
    ways = materialize(links.unionByName(own))
    state = own.select("agent", F.lit(1.0).alias("standing"), F.lit(0.0).alias("before"))
    weight, off = 1.0, inf
    while off > tolerance:
        for _ in range(ROUNDS_A_TABLE):
            mine = F.col("part").isNull()
            sums = (ways.join(state.withColumnRenamed("agent", "other").hint("merge"), "other").groupBy("agent")
                    .agg((1 + passed_on * F.coalesce(F.sum(F.col("part") * F.col("standing")), F.lit(0.0))).alias("due"),
                         F.max(F.when(mine, F.col("standing"))).alias("standing"), F.max(F.when(mine, F.col("before"))).alias("before")))
            state = sums.select("agent", (weight * (F.col("due") - F.col("before")) + F.col("before")).alias("standing"),
                                F.col("standing").alias("before"), F.abs(F.col("due") - F.col("standing")).alias("off"))
            weight = 1 / (1 - passed_on ** 2 / 2) if weight == 1 else 1 / (1 - passed_on ** 2 * weight / 4)
        state = materialize(state)
        off = state.agg(F.max("off")).first()[0] or 0.0
        state, solved = state.drop("off"), state.select("agent", F.col("before").alias("standing"))
    return solved


def agent_network(loans: DataFrame, roles: tuple[str, str] = ("buyers_agent_name", "sellers_agent_name"),
                  volume: str = "closed_volume") -> DataFrame:
    """Loans, volume and score of every agent named in either role of a loan with volume.

    Agents pass ``PASSED_ON`` of their score on to those they share loans with, by
    volume; the rest, and what agents without links have, goes to all alike. Scores
    add up to 1. A name in both roles is one agent, and a loan that names it twice
    counts once.
    """
    pairs = materialize(loans.filter(F.col(volume) > 0).groupBy(F.col(roles[0]).alias("one"), F.col(roles[1]).alias("two"))
                        .agg(F.count("*").alias("loans"), F.sum(volume).alias("volume")))
    named = F.explode(F.array_distinct(F.array_compact(F.array("one", "two")))).alias("agent")
    agents = pairs.select(named, "loans", "volume").groupBy("agent").agg(F.sum("loans").alias("loans"), F.sum("volume").alias("volume"))
    # an agent without links gets the equal share alone, which is a standing of 1
    ranked = materialize(agents.join(standings(agent_links(pairs)).hint("merge"), "agent", "left").fillna(1.0, "standing"))
    total = ranked.agg(F.sum("standing").alias("total"))
    return ranked.select(F.col("agent").alias("agent_name"), "loans", F.col("volume").cast("decimal(28,2)").alias("volume"),
                         (F.col("standing") / total.scalar()).alias("score"))
