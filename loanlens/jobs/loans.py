"""Jobs over the reporting loans table.

Each job builds the loans table from the raw extracts in ``root`` and applies
one operator or report with the parameters a reporting user would pick. The
parameters are keyword arguments so the same job serves other branches, dates
and thresholds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from loanlens.operators import aggregate as agg
from loanlens.operators import derive, filters, ordering
from loanlens.plans import drift, history, network, outcomes, reports, shifts
from loanlens.plans.loans import LOANS_COLUMNS, loans_table
from loanlens.sources.tables import read_table
from loanlens.stored import replace_table


def loans(spark: SparkSession, root: str, where: Column | None = None) -> DataFrame:
    """The reporting loans table built from ``root``/loan_files, or its loans that meet ``where``."""
    return loans_table(read_table(spark, root, "loan_files"), where=where)


def write_loans(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored reporting loans table and return what was written."""
    return replace_table(loans(spark, root), "loans_table")


def closed_units(spark: SparkSession, root: str, start: str = "2024-01-01",
                 end: str = "2024-12-31") -> DataFrame:
    """Closed units and volume per branch for closings in a date range, ranked by volume."""
    return reports.closed_units(loans(spark, root), start, end)


def group_amount(aggregation: str):
    """A job computing ``aggregation`` of loan_amount per branch."""
    def job(spark: SparkSession, root: str) -> DataFrame:
        return agg.aggregate_group(loans(spark, root), "branch_code", "loan_amount", aggregation)
    job.__name__ = f"group_amount_{aggregation}"
    job.__doc__ = f"{aggregation} of loan_amount per branch; rows with no branch are dropped."
    return job


group_min = group_amount("min")
group_max = group_amount("max")
group_sum = group_amount("sum")
group_count = group_amount("count")
group_mean = group_amount("mean")
group_median = group_amount("median")
group_std = group_amount("std")
group_nunique = group_amount("nunique")


def count_all_columns(spark: SparkSession, root: str) -> DataFrame:
    """Number of non-null values of every loans column, in one row."""
    return agg.aggregate_all(loans(spark, root), "count")


def total_closed_volume(spark: SparkSession, root: str) -> DataFrame:
    """Total closed volume of all loans as a one-row frame."""
    return agg.aggregate_column(loans(spark, root), "closed_volume", "sum")


def milestone_units(spark: SparkSession, root: str) -> DataFrame:
    """Units and volume per branch at each loan milestone."""
    return reports.aggregate_milestones(loans(spark, root))


def loan_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the loans view and of its closed subset."""
    return agg.count_rows(loans(spark, root), closed_rows=F.col("closing_date").isNotNull())


def selected_columns(spark: SparkSession, root: str,
                     columns=("loan_number", "closing_date", "branch_code", "loan_amount")) -> DataFrame:
    """The loans view cut to a few columns, in the given order."""
    return loans(spark, root).select(*columns)


def loan_to_income(spark: SparkSession, root: str) -> DataFrame:
    """Loan amount divided by annual income per loan (null on a zero income)."""
    out = derive.derive_from_columns(loans(spark, root), "loan_amount", "annual_income", "/",
                                     "loan_to_income")
    return out.select("loan_number", "loan_to_income")


def appraised_above_price(spark: SparkSession, root: str) -> DataFrame:
    """Whether the appraisal exceeds the purchase price (false when either is missing)."""
    out = derive.derive_from_columns(loans(spark, root), "subject_property_appraised_value",
                                     "subject_property_purchase_price", ">", "appraised_above_price")
    return out.select("loan_number", "appraised_above_price")


def note_rate_bps(spark: SparkSession, root: str) -> DataFrame:
    """Note rate times 100 per loan."""
    out = derive.derive_from_value(loans(spark, root), "note_rate", "100", "*", "note_rate_bps")
    return out.select("loan_number", F.col("note_rate_bps").cast("double"))


def closed_since(spark: SparkSession, root: str, since: str = "2024-07-01") -> DataFrame:
    """Whether each loan closed on or after a date given as text."""
    out = derive.derive_from_value(loans(spark, root), "closing_date", since, ">=",
                                   "closed_since_july")
    return out.select("loan_number", "closed_since_july")


def _filter_job(column, condition, value=None, doc=""):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return filters.filter_rows(loans(spark, root), column, condition, value)
    job.__doc__ = doc
    return job


purpose_is = _filter_job("loan_purpose", "==", "Purchase", "Loans whose purpose is exactly 'Purchase'.")
purpose_is_not = _filter_job("loan_purpose", "!=", "Purchase",
                             "Loans whose purpose is not 'Purchase', including unknown purposes.")
amount_above = _filter_job("loan_amount", ">", "400000", "Loans above 400,000.")
score_below = _filter_job("credit_score", "<", "620", "Loans with a credit score below 620.")
closed_on_or_after = _filter_job("closing_date", ">=", "2024-01-01", "Loans closed in 2024 or later.")
rate_at_most = _filter_job("note_rate", "<=", "5.5", "Loans with a note rate of at most 5.5.")
officer_contains = _filter_job("loan_officer", "contains", "tas",
                               "Loans whose officer name contains 'tas', ignoring case.")
not_closed = _filter_job("closing_date", "is_null", doc="Loans with no closing date.")
has_score = _filter_job("credit_score", "not_null", doc="Loans with a credit score.")
score_at_least_fraction = _filter_job("credit_score", ">=", "700.5",
                                      "Loans with a credit score of at least 700.5.")


def started_since_year(spark: SparkSession, root: str, year: int = 2023) -> DataFrame:
    """Loans started in ``year`` or later."""
    return filters.filter_since_year(loans(spark, root), "started_date", year)


def reached_milestone(spark: SparkSession, root: str, milestone: str = "locked") -> DataFrame:
    """Loans that reached a named milestone."""
    return filters.filter_milestone(loans(spark, root), milestone)


def branch_scope(spark: SparkSession, root: str, branch: str = "BR007",
                 unrestricted: bool = False) -> DataFrame:
    """The loans a user of ``branch`` may see; those of other branches are left out before the shuffle."""
    return filters.scope_rows(loans(spark, root, where=filters.in_scope(branch, unrestricted)), branch, unrestricted)


def largest_loans(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n largest loans by amount, with their rank."""
    return ordering.top_n(loans(spark, root), "loan_amount", False, n, ["loan_number"])


def lowest_scores(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n loans with the lowest credit score, with their rank."""
    return ordering.top_n(loans(spark, root), "credit_score", True, n, ["loan_number"])


def loan_page(spark: SparkSession, root: str, start: int = 100, n: int = 50) -> DataFrame:
    """One page of the loans view by loan number, with the total row count."""
    return ordering.page_rows(loans(spark, root), ["loan_number"], start, n)


def largest_per_branch(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k largest loans of every branch."""
    out = ordering.top_k_per_group(loans(spark, root), "branch_code", "loan_amount", k,
                                   ascending=False, tie_breakers=["loan_number"])
    return out.select("branch_code", "rank", "loan_number", "loan_amount")


def closing_part(part: str):
    """A job adding the year, month or day of the closing date."""
    def job(spark: SparkSession, root: str) -> DataFrame:
        out = derive.extract_datepart(loans(spark, root), "closing_date", part)
        return out.select("loan_number", f"closing_date_{part}")
    job.__name__ = f"closing_{part}"
    job.__doc__ = f"The {part} of each loan's closing date."
    return job


closing_year = closing_part("year")
closing_month = closing_part("month")
closing_day = closing_part("day")


def started_recently(spark: SparkSession, root: str, as_of: str = "2025-06-30",
                     days: int = 30) -> DataFrame:
    """Loans started in the ``days`` days ending on ``as_of``."""
    return filters.filter_recent_days(loans(spark, root), "started_date", as_of, days)


def loans_as_json(spark: SparkSession, root: str) -> DataFrame:
    """Each loan serialised to a JSON object, nulls kept."""
    from loanlens.functions.rows import rows_to_json
    return rows_to_json(loans(spark, root), "loan_number", list(LOANS_COLUMNS))


def monthly_closed(spark: SparkSession, root: str) -> DataFrame:
    """Closed units and volume per branch and month."""
    return reports.monthly_closed_volume(loans(spark, root))


def top_closers(spark: SparkSession, root: str, year: int = 2024, k: int = 3) -> DataFrame:
    """The best k officers by closed volume per branch in a year."""
    return reports.officer_top_closers(loans(spark, root), year, k)


def expiring_locks(spark: SparkSession, root: str, as_of: str = "2025-06-30",
                   days: int = 14) -> DataFrame:
    """Open locks expiring within ``days`` days of ``as_of``."""
    return reports.lock_expiry_watch(loans(spark, root), dt.date.fromisoformat(as_of), days)


def median_amount_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median loan amount per branch."""
    return reports.approx_median_amount(loans(spark, root))


def distinct_officers_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct officer count per branch."""
    return reports.approx_distinct_officers(loans(spark, root))


def conformed_loans(spark: SparkSession, root: str) -> DataFrame:
    """The loans table cast to the dictionary's declared types, with column metadata."""
    from loanlens.sources.dictionary import LOANS_DICTIONARY, conform
    return conform(loans(spark, root), LOANS_DICTIONARY)


def described_view(spark: SparkSession, root: str) -> DataFrame:
    """Dictionary entries of a derived loans view: kept columns plus a derived ratio."""
    from loanlens.sources.dictionary import LOANS_DICTIONARY, describe_view
    view = derive.derive_from_columns(
        loans(spark, root).select("loan_number", "branch_code", "loan_amount", "annual_income"),
        "loan_amount", "annual_income", "/", "loan_to_income")
    return describe_view(spark, view, LOANS_DICTIONARY)


def cycle_times(spark: SparkSession, root: str) -> DataFrame:
    """Mean and median days from a loan's start to each milestone, per branch."""
    return reports.milestone_cycle_times(loans(spark, root))


def officer_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Each loan officer's loans, volumes, latest closing and first branch."""
    functions = {"loan_number": "count", "loan_amount": "sum", "closed_volume": "sum", "closing_date": "max", "branch_code": "first"}
    return agg.aggregate_per_column(loans(spark, root), "loan_officer", functions, order=["started_date", "loan_number"])


def last_extract(spark: SparkSession, root: str):
    """The time of the newest extract, up to which open loans have been watched."""
    return read_table(spark, root, "loan_files").select(F.max("extracted_at")).scalar()


def odds_of_closing(spark: SparkSession, root: str) -> DataFrame:
    """How likely a loan is to have closed or been denied within any number of days, per branch."""
    return outcomes.closing_odds(loans(spark, root), F.to_date(last_extract(spark, root)))


def write_history(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored history of the loans table and return what was written."""
    return replace_table(history.loan_history(read_table(spark, root, "loan_files")), "loan_history")


def open_loans_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Open loans per branch and stage at every month end, as known on that day."""
    return history.month_end_open_loans(history.loan_history(read_table(spark, root, "loan_files")), last_extract(spark, root))


def shifts_of_volume(spark: SparkSession, root: str) -> DataFrame:
    """Months in which a branch's closed volume moved to a new level."""
    return shifts.volume_shifts(monthly_closed(spark, root))


def drift_of_columns(spark: SparkSession, root: str) -> DataFrame:
    """How far each numeric loans column moved from month to month; the months' sketches are stored for later comparisons."""
    return drift.column_drift(replace_table(drift.monthly_sketches(loans(spark, root), "started_date"), "loan_sketches"))


def ranked_agents(spark: SparkSession, root: str) -> DataFrame:
    """Buyers' and sellers' agents, scored by the closed volume that reaches them through shared loans."""
    return network.agent_network(loans(spark, root))
