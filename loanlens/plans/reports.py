"""Branch and officer reports over the loans table.

Each report is one grouped aggregation (partial aggregation before the shuffle
on its keys), optionally followed by a ranked window cut to the top rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from loanlens.functions.money import sum_or_zero
from loanlens.operators.ordering import top_k_per_group

# Milestones of the funnel and milestone reports: (output prefix, date column,
# volume output name).
MILESTONES = (
    ("started", "started_date", "started_volume"),
    ("pre_approval", "pre_approval_date", "pre_approval_volume"),
    ("greenlight_approval", "greenlight_approval_date", "greenlight_approval_volume"),
    ("application", "application_date", "application_volume"),
    ("lock", "lock_date", "lock_volume"),
    ("closing", "closing_date", "closed_volume"),
)


def _date(v: dt.date | str) -> dt.date:
    return v if isinstance(v, dt.date) else dt.date.fromisoformat(str(v))


def closed_units(loans: DataFrame, start: dt.date | str = "2024-01-01",
                 end: dt.date | str = "2024-12-31", by: str = "branch_code") -> DataFrame:
    """Closed loan units and volume per branch for closings in ``[start, end]``, ranked.

    Rank 1 is the largest closed volume; ties go to the smaller branch code.
    The ranking window runs over one row per branch.
    """
    closed = loans.filter(F.col("closing_date").between(F.lit(_date(start)), F.lit(_date(end))))
    per = (closed.dropna(subset=[by]).groupBy(by)
           .agg(F.count(F.lit(1)).alias("closing_units"),
                sum_or_zero("closed_volume").alias("closed_volume")))
    rank = F.row_number().over(Window.orderBy(F.col("closed_volume").desc(), F.col(by).asc()))
    return per.withColumn("rank", rank)


def monthly_closed_volume(loans: DataFrame, by: str = "branch_code") -> DataFrame:
    """Closed units and volume per branch and calendar month of closing."""
    closed = loans.filter(F.col("closing_date").isNotNull()).dropna(subset=[by])
    return (closed.groupBy(by, F.year("closing_date").alias("year"),
                           F.month("closing_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("closing_units"),
                 sum_or_zero("closed_volume").alias("closed_volume")))


def officer_top_closers(loans: DataFrame, year: int = 2024, k: int = 3) -> DataFrame:
    """The ``k`` officers with the most closed volume in ``year`` within each branch."""
    start, end = dt.date(year, 1, 1), dt.date(year, 12, 31)
    per = (loans.filter(F.col("closing_date").between(F.lit(start), F.lit(end)))
           .dropna(subset=["branch_code", "loan_officer"])
           .groupBy("branch_code", "loan_officer")
           .agg(F.count(F.lit(1)).alias("closing_units"),
                sum_or_zero("closed_volume").alias("closed_volume")))
    ranked = top_k_per_group(per, "branch_code", "closed_volume", k, ascending=False,
                             tie_breakers=["loan_officer"])
    return ranked.select("branch_code", "rank", "loan_officer", "closing_units", "closed_volume")


def lock_expiry_watch(loans: DataFrame, as_of: dt.date | str, days: int = 14) -> DataFrame:
    """Open locked loans whose rate lock expires within ``days`` days of ``as_of``."""
    anchor = _date(as_of)
    last = anchor + dt.timedelta(days=days)
    watch = loans.filter(F.col("lock_date").isNotNull() & F.col("closing_date").isNull()
                         & F.col("denial_date").isNull()
                         & F.col("rate_lock_expiration_date").between(F.lit(anchor), F.lit(last)))
    return watch.select("loan_number", "branch_code", "loan_officer", "rate_lock_expiration_date",
                        F.datediff("rate_lock_expiration_date", F.lit(anchor)).alias("days_left"))


def milestone_measures(units_expr, volume_of, prefix_cols=MILESTONES):
    """Units and volume aggregate columns for every milestone."""
    out = []
    for name, date_col, vol_name in prefix_cols:
        reached = F.col(date_col).isNotNull()
        out.append(units_expr(reached).alias(f"{name}_units"))
        out.append(sum_or_zero(F.when(reached, volume_of(name))).alias(vol_name))
    return out


def aggregate_milestones(loans: DataFrame, by: str = "branch_code") -> DataFrame:
    """Per branch, how many loans reached each milestone and their summed amount."""
    measures = milestone_measures(lambda reached: F.count(F.when(reached, 1)),
                                  lambda name: F.col("loan_amount"))
    return loans.dropna(subset=[by]).groupBy(by).agg(*measures)


def approx_median_amount(loans: DataFrame, by: str = "branch_code",
                         accuracy: int = 10000) -> DataFrame:
    """Approximate median loan amount per branch (rank error about 1/accuracy).

    Uses a mergeable quantile sketch, so a branch of any size is summarised
    without holding its values in one task.
    """
    return (loans.dropna(subset=[by]).groupBy(by)
            .agg(F.percentile_approx(F.col("loan_amount").cast("double"), 0.5, accuracy)
                 .alias("approx_median")))


def approx_distinct_officers(loans: DataFrame, by: str = "branch_code") -> DataFrame:
    """Approximate count of distinct loan officers per branch.

    One mergeable sketch per branch, whose relative error is about 1 %.
    """
    officers = F.hll_sketch_estimate(F.hll_sketch_agg("loan_officer", 14))
    return (loans.dropna(subset=[by]).groupBy(by)
            .agg(F.coalesce(officers, F.lit(0)).cast("bigint").alias("officers")))


def milestone_cycle_times(loans: DataFrame, by: str = "branch_code") -> DataFrame:
    """Days that loans take from their start to each milestone, per branch.

    A milestone dated before the start gives negative days. Loans are first
    counted by day, so a branch of any size comes down to one row per number of
    days, from which the mean and the exact median follow.
    """
    reached = F.array(*[F.struct(F.lit(name).alias("milestone"), F.datediff(date, "started_date").alias("days"))
                        for name, date, _ in MILESTONES[1:]])
    counts = (loans.dropna(subset=[by]).select(by, F.explode(reached).alias("m")).select(by, "m.*")
              .filter(F.col("days").isNotNull()).groupBy(by, "milestone", "days").agg(F.count(F.lit(1)).alias("loans")))
    group = Window.partitionBy(by, "milestone")
    placed = counts.withColumns({"units": F.sum("loans").over(group),
                                 "upto": F.sum("loans").over(group.orderBy("days"))})
    at = lambda rank: F.min(F.when(F.col("upto") >= rank, F.col("days")))
    middle = (at(F.floor((F.col("units") + 1) / 2)) + at(F.floor(F.col("units") / 2) + 1)) / 2
    return placed.groupBy(by, "milestone").agg(
        F.sum("loans").alias("units"), (F.sum(F.col("days") * F.col("loans")) / F.sum("loans")).alias("mean_days"),
        middle.alias("median_days"))


def hidden_rows(datasets: dict[str, DataFrame], divisions: DataFrame, by: str = "branch_code") -> DataFrame:
    """Rows of each dataset that no branch's users see, as their branch code names no division.

    Users see the rows whose code equals their branch's name exactly. Where a
    code differs from a name only in case or surrounding spaces, that name is
    given as the likely branch.
    """
    counts = None
    for name, rows in datasets.items():
        part = rows.groupBy(by).agg(F.count(F.lit(1)).alias("hidden_rows")).select(F.lit(name).alias("dataset"), by, "hidden_rows")
        counts = part if counts is None else counts.unionByName(part)
    names = divisions.select(F.col("division_name").alias(by))
    likely = (names.filter(F.col(by).isNotNull()).groupBy(F.lower(F.trim(by)).alias("_plain")).agg(F.min(by).alias("likely_branch")))
    hidden = counts.join(names, by, "left_anti")
    return (hidden.join(likely, F.lower(F.trim(by)) == F.col("_plain"), "left")
            .select("dataset", by, "hidden_rows", "likely_branch"))
