"""How loans and leads turn out over time, with those still open counted fairly.

A loan that is still open has neither failed nor closed. It counts among the
loans at risk for as long as it has been watched, and leaves them after that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from loanlens.plans.attribution import SUM_TYPE, lead_loan_pairs


def closing_odds(loans: DataFrame, watched_until: Column, by: str = "branch_code") -> DataFrame:
    """Chance that a loan has closed, or been denied, within a number of days of its start.

    Aalen-Johansen estimates for two competing outcomes: a row for each group and
    number of days at which a loan ended. ``at_risk`` are the loans that lasted at
    least that long. Loans are first counted by day, so a group of any size comes
    down to a row per number of days, over which the windows run.
    """
    closed = F.col("closing_date").isNotNull() & (F.col("denial_date").isNull() | (F.col("closing_date") <= F.col("denial_date")))
    denied = ~closed & F.col("denial_date").isNotNull()
    end = F.coalesce(F.least("closing_date", "denial_date"), watched_until)
    days = F.greatest(F.datediff(end, "started_date"), F.lit(0))
    ended = (loans.dropna(subset=[by]).groupBy(by, days.alias("days"))
             .agg(F.count(F.lit(1)).alias("loans"), F.count_if(closed).alias("closed"), F.count_if(denied).alias("denied")))
    group = Window.partitionBy(by)
    rows = (ended.withColumn("at_risk", F.sum("loans").over(group.orderBy(F.col("days").desc())))
            .filter(F.col("closed") + F.col("denied") > 0))
    before = group.orderBy("days").rowsBetween(Window.unboundedPreceding, -1)
    # the product of the shares that went on, as a sum of logs; no row follows a share of zero
    left = F.exp(F.coalesce(F.sum(F.log1p(-(F.col("closed") + F.col("denied")) / F.col("at_risk"))).over(before), F.lit(0.0)))
    upto = group.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    odds = lambda ends: F.sum(F.col("left") * F.col(ends) / F.col("at_risk")).over(upto)
    return (rows.withColumn("left", left)
            .select(by, "days", "at_risk", "closed", "denied", odds("closed").alias("closing_odds"), odds("denied").alias("denial_odds")))


def lead_cohort_closings(leads: DataFrame, accounts: DataFrame, loans: DataFrame, watched_until: Column,
                         within: tuple[int, ...] = (90, 180, 365), by: str = "lead_source_name") -> DataFrame:
    """For the leads of each month and source, how many led to a closed loan within so many days.

    A lead counts once, by its earliest closing that isn't before the lead itself.
    A number is null until every lead of the month has been watched for that long.
    """
    pairs = lead_loan_pairs(leads, accounts, loans.filter("closing_date IS NOT NULL"), ("closing_date",), ("lead_id", "created_date"))
    first = (pairs.filter(F.col("closing_date") >= F.col("created_date")).groupBy("lead_id")
             .agg(F.min(F.datediff("closing_date", "created_date")).alias("days")))
    month = F.trunc("created_date", "month").alias("month")
    counts = [F.count_if(F.col("days") <= n).alias(f"closed_{n}") for n in within]
    cohorts = (leads.dropna(subset=[by, "created_date"]).select("lead_id", month, by, "lead_cost").join(first, "lead_id", "left")
               .groupBy("month", by).agg(F.count(F.lit(1)).alias("leads"),
                                         F.coalesce(F.sum("lead_cost"), F.lit(0)).cast(SUM_TYPE).alias("lead_cost"), *counts))
    over = lambda n: F.date_add(F.last_day("month"), n) <= watched_until
    return cohorts.select("month", by, "leads", "lead_cost", *[F.when(over(n), F.col(f"closed_{n}")).alias(f"closed_{n}") for n in within])


# DuckDB statements over the loans table L and the leads table E.
CLOSING_ODDS_SQL = """
, O AS (SELECT branch_code,
    greatest(0, coalesce(least(closing_date, denial_date), (SELECT max(extracted_at)::DATE FROM loan_files)) - started_date)::INTEGER AS days,
    coalesce(closing_date <= coalesce(denial_date, closing_date), false) AS closed,
    coalesce(denial_date < coalesce(closing_date, DATE '9999-12-31'), false) AS denied
  FROM L WHERE branch_code IS NOT NULL),
R AS (SELECT branch_code, days, (SELECT count(*) FROM O AS later WHERE later.branch_code = O.branch_code AND later.days >= O.days) AS at_risk,
    count(*) FILTER (WHERE closed) AS closed, count(*) FILTER (WHERE denied) AS denied
  FROM O GROUP BY branch_code, days HAVING count(*) FILTER (WHERE closed OR denied) > 0),
S AS (SELECT *, coalesce(product(1 - (closed + denied) / at_risk) OVER (PARTITION BY branch_code ORDER BY days
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS still_open FROM R)
SELECT branch_code, days, at_risk, closed, denied,
  sum(still_open * closed / at_risk) OVER w AS closing_odds, sum(still_open * denied / at_risk) OVER w AS denial_odds
FROM S WINDOW w AS (PARTITION BY branch_code ORDER BY days)"""

COHORT_CLOSINGS_SQL = """
, D AS (SELECT E.lead_id, min(L.closing_date - E.created_date) AS days
  FROM E JOIN borrower_accounts a ON E.lead_id = a.attributed_lead_id JOIN L ON a.account_id = L.primary_account_id
  WHERE L.closing_date >= E.created_date GROUP BY E.lead_id),
C AS (SELECT date_trunc('month', created_date)::DATE AS month, lead_source_name, lead_cost, days
  FROM E LEFT JOIN D USING (lead_id) WHERE lead_source_name IS NOT NULL)
SELECT month, lead_source_name, count(*) AS leads, coalesce(sum(lead_cost), 0)::DECIMAL(28,2) AS lead_cost,
  CASE WHEN last_day(month) + 90 <= (SELECT max(extracted_at)::DATE FROM loan_files) THEN count(*) FILTER (WHERE days <= 90) END AS closed_90,
  CASE WHEN last_day(month) + 180 <= (SELECT max(extracted_at)::DATE FROM loan_files) THEN count(*) FILTER (WHERE days <= 180) END AS closed_180,
  CASE WHEN last_day(month) + 365 <= (SELECT max(extracted_at)::DATE FROM loan_files) THEN count(*) FILTER (WHERE days <= 365) END AS closed_365
FROM C GROUP BY month, lead_source_name"""
