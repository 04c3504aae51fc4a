"""Attribution of loans to the marketing leads that produced them.

A lead opens one or more borrower accounts; a loan names its primary account.
Following lead -> account -> loan gives (lead, loan) pairs. The funnel reports
pre-aggregate loans per account and per lead before joining upwards, so the
largest table is reduced on each task before any shuffle and a hot account or
lead costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import DecimalType

from loanlens.plans.reports import MILESTONES

SUM_TYPE = DecimalType(28, 2)
PAIR_SUMS = ("front_end_net", "back_end_net", "loan_level_expenses", "loan_level_revenue",
             "commission_expenses", "total_profit")


def _keyed(df: DataFrame, key: str) -> DataFrame:
    return df.filter(F.col(key).isNotNull())


def lead_loan_pairs(leads: DataFrame, accounts: DataFrame, loans: DataFrame,
                    loan_columns: list[str] | tuple[str, ...] = ("loan_number", "loan_amount"),
                    lead_columns: list[str] | tuple[str, ...] = ("lead_id", "branch_code",
                                                                 "lead_source_name")) -> DataFrame:
    """One row per (lead, account, loan) match; lead columns win over loan columns.

    Inner joins on ``lead_id = attributed_lead_id`` and then
    ``account_id = primary_account_id``; null keys never match.
    """
    acc = _keyed(accounts.select("account_id", "attributed_lead_id"), "attributed_lead_id")
    lds = _keyed(leads.select(*lead_columns), "lead_id")
    lns = _keyed(loans.select("primary_account_id",
                              *[c for c in loan_columns if c not in lead_columns]),
                 "primary_account_id")
    pairs = (lds.join(acc, lds["lead_id"] == acc["attributed_lead_id"])
             .join(lns, F.col("account_id") == lns["primary_account_id"]))
    return pairs.drop("attributed_lead_id", "primary_account_id")


def join_bridge(leads: DataFrame, accounts: DataFrame, loans: DataFrame) -> DataFrame:
    """Lead-loan matches with the lead's branch and source and the loan's amount."""
    pairs = lead_loan_pairs(leads, accounts, loans)
    return pairs.select("lead_id", "account_id", "loan_number", "branch_code",
                        "lead_source_name", "loan_amount")


def leads_without_loans(leads: DataFrame, accounts: DataFrame, loans: DataFrame) -> DataFrame:
    """Leads with no loan through any of their accounts (a left anti join)."""
    matched = (_keyed(accounts.select("account_id", "attributed_lead_id"), "attributed_lead_id")
               .join(_keyed(loans.select(F.col("primary_account_id").alias("account_id")),
                            "account_id"), "account_id", "left_semi")
               .select(F.col("attributed_lead_id").alias("lead_id")))
    return (leads.join(matched, "lead_id", "left_anti")
            .select("lead_id", "branch_code", "lead_source_name", "created_date"))


def _pair_measures() -> list[Column]:
    """Per-loan measure columns whose sums make up the funnel."""
    amount = F.col("loan_amount")
    out = [F.lit(1).alias("started_units"), amount.alias("started_volume")]
    for name, date_col, vol in MILESTONES[1:]:
        reached = F.col(date_col).isNotNull()
        out.append(F.when(reached, 1).otherwise(0).alias(f"{name}_units"))
        out.append(F.when(reached, amount).alias(vol))
    out += [F.col(c).alias(c) for c in PAIR_SUMS]
    return out


def _measure_names() -> list[str]:
    names = ["started_units", "started_volume"]
    for name, _, vol in MILESTONES[1:]:
        names += [f"{name}_units", vol]
    return names + list(PAIR_SUMS)


def _resum(names: list[str]) -> list[Column]:
    return [F.sum(n).alias(n) for n in names]


def conversion_funnel(leads: DataFrame, accounts: DataFrame, loans: DataFrame,
                      by: str | tuple[str, ...] = "branch_code", fill_zero: bool = False,
                      within: tuple[str, ...] = ()) -> DataFrame:
    """Lead-to-loan funnel per group of leads.

    ``lead_units`` and ``lead_cost`` count each lead once. Loan measures sum
    over the group's (lead, loan) pairs: units and volume at every milestone,
    net income and profit columns; ``total_profit`` adds the (negative) lead
    cost. A group without pairs has null loan measures unless ``fill_zero``.
    ``loans`` must carry the profit columns (see ``loans_table(keep=...)``).
    A loan counts for a lead only where both have the same value in each of the
    ``within`` columns.
    """
    names = _measure_names()
    by = [by] if isinstance(by, str) else list(by)
    per_account = (_keyed(loans, "primary_account_id")
                   .select(F.col("primary_account_id").alias("account_id"), *within, *_pair_measures())
                   .groupBy("account_id", *within).agg(*_resum(names)))
    acc = _keyed(accounts.select("account_id", "attributed_lead_id"), "attributed_lead_id")
    per_lead = (per_account.join(acc, "account_id")
                .groupBy(F.col("attributed_lead_id").alias("lead_id"), *within).agg(*_resum(names)))
    keyed_leads = leads.dropna(subset=by)
    per_group_pairs = (per_lead.join(keyed_leads.select("lead_id", *dict.fromkeys([*by, *within])), ["lead_id", *within])
                       .groupBy(*by).agg(*_resum(names)))
    lead_totals = keyed_leads.groupBy(*by).agg(
        F.count(F.lit(1)).alias("lead_units"),
        F.coalesce(F.sum("lead_cost"), F.lit(0)).cast(SUM_TYPE).alias("lead_cost"))
    joined = lead_totals.join(per_group_pairs, by, "left")
    has_pairs = F.col("started_units").isNotNull()
    out = [*map(F.col, by), F.col("lead_units"), F.col("lead_cost")]
    for n in names:
        if n.endswith("_units"):
            value = F.col(n).cast("bigint")
        else:
            value = F.when(has_pairs, F.coalesce(F.col(n), F.lit(0))).cast(SUM_TYPE)
        if n == "total_profit":
            value = (value + F.col("lead_cost")).cast(SUM_TYPE)
        if fill_zero:
            value = F.coalesce(value, F.col("lead_cost") if n == "total_profit" else F.lit(0))
        out.append(value.alias(n))
    return joined.select(*out)


def branch_user_funnel(leads: DataFrame, accounts: DataFrame, loans: DataFrame) -> DataFrame:
    """The lead-source funnel that each branch's users see.

    Users see only the leads and loans of their branch, so a loan that another
    branch made of a lead doesn't count, while the lead and its cost do.
    """
    return conversion_funnel(leads, accounts, loans, ("branch_code", "lead_source_name"), within=("branch_code",))


def lead_source_payback(funnel: DataFrame) -> DataFrame:
    """Lead sources of a conversion funnel ranked by profit, with their cost per closed loan.

    ``lead_cost`` is negative and ``total_profit`` is net of it. Sources without
    loans come last. The ranking window runs over one row per source.
    """
    cost = F.when(F.col("closing_units") > 0, F.round(-F.col("lead_cost") / F.col("closing_units"), 2))
    order = Window.orderBy(F.col("total_profit").desc_nulls_last(), "lead_source_name")
    return funnel.withColumns({"cost_per_closed_unit": cost.cast(SUM_TYPE), "rank": F.row_number().over(order)})


def lead_attribution(leads: DataFrame, accounts: DataFrame, loans: DataFrame) -> DataFrame:
    """One row per lead with all columns of its loans rolled up.

    ``loans`` is the number of attributed loans. Milestone units and volumes and
    the profit columns are summed. Every other loan column is at its maximum,
    each on its own; one that a lead column shares its name with ends in
    ``_loan``. Leads without loans keep null loan columns.
    """
    names = _measure_names()
    others = [c for c in loans.columns if c not in (*names, "primary_account_id")]
    maxima = {c: f"{c}_loan" if c in leads.columns else c for c in others}
    rolled = [*_resum(names), *[F.max(c).alias(c) for c in maxima.values()]]
    per_account = (_keyed(loans, "primary_account_id")
                   .select(F.col("primary_account_id").alias("account_id"), *_pair_measures(),
                           *[F.col(c).alias(out) for c, out in maxima.items()])
                   .groupBy("account_id").agg(*rolled))
    acc = _keyed(accounts.select("account_id", "attributed_lead_id"), "attributed_lead_id")
    per_lead = (per_account.join(acc, "account_id").groupBy(F.col("attributed_lead_id").alias("lead_id"))
                .agg(F.sum("started_units").alias("loans"), *rolled, F.max("account_id").alias("account_id")))
    return leads.join(per_lead, "lead_id", "left")
