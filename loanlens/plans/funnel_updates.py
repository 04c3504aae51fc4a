"""The conversion funnel kept current: what loan extracts change in it, instead of the whole anew.

All loan measures of the funnel are sums over loans. So when a loan's row in the
loans table changes, its old measures are taken away from the branch of the leads
that its old account belongs to, and its new ones are added to that of the new
account. Leads and accounts are taken as they are now.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from loanlens.plans.attribution import SUM_TYPE, _keyed, _measure_names, _pair_measures
from loanlens.plans.loans import PROFIT_COLUMNS, shape_loans
from loanlens.plans.merge import MONTH, LoanStateTable

MEASURES = tuple(_measure_names())


def funnel_changes(leads: DataFrame, accounts: DataFrame, signed: DataFrame, *by: str) -> DataFrame:
    """Changes of the funnel's loan measures per ``by`` and branch, from loans that come (sign 1) and go (sign -1).

    Rows in which every measure stays the same are left out.
    """
    total = [F.sum(F.col(m)).alias(m) for m in MEASURES]
    per_account = (_keyed(signed, "primary_account_id").select(F.col("primary_account_id").alias("account_id"), "sign", *by, *_pair_measures())
                   .groupBy("account_id", *by).agg(*[F.sum(F.col("sign") * F.coalesce(m, F.lit(0))).alias(m) for m in MEASURES]))
    moved = per_account.filter(" OR ".join(f"{m} != 0" for m in MEASURES))
    owners = _keyed(accounts.select("account_id", F.col("attributed_lead_id").alias("lead_id")), "lead_id")
    branches = leads.dropna(subset=["branch_code"]).select("lead_id", "branch_code")
    sums = moved.join(owners, "account_id").join(branches, "lead_id").groupBy(*by, "branch_code").agg(*total)
    typed = [F.col(m).cast("bigint" if m.endswith("_units") else SUM_TYPE).alias(m) for m in MEASURES]
    return sums.filter(" OR ".join(f"{m} != 0" for m in MEASURES)).select(*by, "branch_code", *typed)


def monthly_funnel_changes(leads: DataFrame, accounts: DataFrame, loan_files: DataFrame) -> DataFrame:
    """What the extracts of each calendar month changed in every branch's funnel.

    A loan's last extract of a month comes in that month and goes in the next one
    that has an extract of it.
    """
    extracts = loan_files.withColumn("month", F.trunc("extracted_at", "month"))
    others = [c for c in extracts.columns if c not in ("loan_number", "month")]
    last = extracts.groupBy("loan_number", "month").agg(*[F.max_by(c, "extracted_at").alias(c) for c in others])
    spans = last.withColumn("until", F.lead("month").over(Window.partitionBy("loan_number").orderBy("month")))
    rows = shape_loans(spans, keep=(*PROFIT_COLUMNS, "month", "until"))
    signs = F.explode(F.array(F.struct(F.col("month").alias("month"), F.lit(1).alias("sign")),
                              F.struct(F.col("until").alias("month"), F.lit(-1).alias("sign")))).alias("at")
    signed = rows.withColumn("at", signs).drop("month", "until").select("*", "at.month", "at.sign").filter("month IS NOT NULL")
    return funnel_changes(leads, accounts, signed, "month")


class StoredFunnel:
    """Loan measures of the branch funnel, updated with every merge of new extracts.

    Each merge's changes are stored under the version of the loans state that it
    made. Merging extracts again changes nothing, and changes that a stop kept from
    being stored are made up for by the next merge.
    """

    def __init__(self, spark: SparkSession, path: str, leads: DataFrame, accounts: DataFrame):
        self.spark, self.changes = spark, f"{path.rstrip('/')}/changes"
        self.leads, self.accounts = leads, accounts
        self.loans = LoanStateTable(spark, f"{path.rstrip('/')}/loans")
        empty = funnel_changes(leads, accounts, self.signed(None)).limit(0)
        self.schema = f"version int, {', '.join(f'{f.name} {f.dataType.simpleString()}' for f in empty.schema)}"
        spark.createDataFrame([], self.schema).write.partitionBy("version").mode("append").parquet(self.changes)

    def signed(self, version: int | None, sign: int = 1, months: list[int] | None = None) -> DataFrame:
        """Loans of a version's months, to be added or taken away; none for a version that doesn't exist."""
        state = self.loans.read_state(months, version) if version else None
        if state is None:
            from loanlens.sources.schemas import LOAN_FILES
            state = self.spark.createDataFrame([], LOAN_FILES).withColumn(MONTH, F.lit(0))
        return shape_loans(state.drop(MONTH), keep=PROFIT_COLUMNS).withColumn("sign", F.lit(sign))

    def stored(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.changes)

    def merge(self, extracts: DataFrame) -> None:
        """Merge raw extracts into the loans state and bring the funnel up to it."""
        newest = self.loans.merge(extracts)
        done = self.stored().agg(F.max("version")).first()[0] or 0
        for version in range(done + 1, newest + 1):
            (_, old), (_, new) = self.loans.manifest(version - 1), self.loans.manifest(version)
            months = [m for m in new if new[m] != old.get(m)]
            both = self.signed(version, 1, months).unionByName(self.signed(version - 1, -1, months))
            (funnel_changes(self.leads, self.accounts, both).withColumn("version", F.lit(version))
             .coalesce(1).write.partitionBy("version").mode("append").parquet(self.changes))

    def measures(self) -> DataFrame:
        """The loan measures of every branch with loans, total_profit before the leads' cost."""
        typed: list[Column] = [F.sum(m).cast("bigint" if m.endswith("_units") else SUM_TYPE).alias(m) for m in MEASURES]
        return self.stored().groupBy("branch_code").agg(*typed).filter("started_units != 0")
