"""Jobs over leads, borrower accounts and loans: the leads table, attribution of
loans to leads, and the conversion funnels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from loanlens.operators.joins import join_views
from loanlens.jobs.loans import last_extract
from loanlens.plans import attribution, outcomes, reports
from loanlens.plans.funnel_updates import MEASURES, monthly_funnel_changes
from loanlens.plans.leads import leads_table
from loanlens.plans.loans import PROFIT_COLUMNS, loans_table
from loanlens.sources.dictionary import LEADS_DICTIONARY, LOANS_DICTIONARY, column_profile, conform
from loanlens.sources.tables import read_table
from loanlens.stored import replace_table


def leads(spark: SparkSession, root: str) -> DataFrame:
    """The reporting leads table built from ``root``."""
    return leads_table(read_table(spark, root, "lead_records"),
                       read_table(spark, root, "lead_sources"),
                       read_table(spark, root, "lead_owners"))


def write_leads(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored reporting leads table and return what was written."""
    return replace_table(leads(spark, root), "leads_table")


def _loans(spark: SparkSession, root: str, keep=()) -> DataFrame:
    return loans_table(read_table(spark, root, "loan_files"), keep=tuple(keep))


def bridge(spark: SparkSession, root: str) -> DataFrame:
    """Each loan attributed to a lead through its account, with lead attributes."""
    return attribution.join_bridge(leads(spark, root), read_table(spark, root, "borrower_accounts"),
                                   _loans(spark, root))


def unconverted_leads(spark: SparkSession, root: str) -> DataFrame:
    """Leads that produced no loan."""
    return attribution.leads_without_loans(leads(spark, root),
                                           read_table(spark, root, "borrower_accounts"),
                                           _loans(spark, root))


def funnel_by(key: str):
    """A job computing the conversion funnel grouped by a lead column."""
    def job(spark: SparkSession, root: str) -> DataFrame:
        return attribution.conversion_funnel(
            leads(spark, root), read_table(spark, root, "borrower_accounts"),
            _loans(spark, root, keep=PROFIT_COLUMNS), by=key)
    job.__name__ = f"funnel_by_{key}"
    job.__doc__ = f"Lead conversion funnel grouped by the lead's {key}."
    return job


funnel_by_branch = funnel_by("branch_code")
funnel_by_source = funnel_by("lead_source_name")


def attribution_rollup(spark: SparkSession, root: str) -> DataFrame:
    """One row per lead with its attributed loans rolled up."""
    return attribution.lead_attribution(
        leads(spark, root), read_table(spark, root, "borrower_accounts"),
        _loans(spark, root, keep=PROFIT_COLUMNS))


def funnel_of_branch_users(spark: SparkSession, root: str) -> DataFrame:
    """For every branch, the funnel by lead source that its users see."""
    return attribution.branch_user_funnel(leads(spark, root), read_table(spark, root, "borrower_accounts"),
                                          _loans(spark, root, keep=PROFIT_COLUMNS))


def source_payback(spark: SparkSession, root: str) -> DataFrame:
    """Lead sources ranked by profit net of their cost."""
    return attribution.lead_source_payback(funnel_by_source(spark, root))


def rows_hidden_by_scoping(spark: SparkSession, root: str) -> DataFrame:
    """Loans and leads whose branch code names no division, so that no branch's users see them."""
    return reports.hidden_rows({"loans": _loans(spark, root), "leads": leads(spark, root)}, read_table(spark, root, "divisions"))


def conformed_leads(spark: SparkSession, root: str) -> DataFrame:
    """The leads table cast to the dictionary's declared types, with column metadata."""
    return conform(leads(spark, root), LEADS_DICTIONARY)


def profiled_columns(spark: SparkSession, root: str) -> DataFrame:
    """Type, meaning, filled rows and range of every column of the loans and leads tables."""
    profiles = [column_profile(table, dictionary).select(F.lit(name).alias("dataset"), "*") for name, table, dictionary in (
        ("loans", _loans(spark, root), LOANS_DICTIONARY), ("leads", leads(spark, root), LEADS_DICTIONARY))]
    return profiles[0].unionByName(profiles[1])


def loans_to_accounts(how: str):
    """A job joining loans to borrower accounts on the account id."""
    def job(spark: SparkSession, root: str) -> DataFrame:
        loans = _loans(spark, root).select("loan_number", "loan_amount", "primary_account_id")
        accounts = read_table(spark, root, "borrower_accounts").select(
            "account_id", "attributed_lead_id", "opened_at")
        out = join_views(loans, accounts, "primary_account_id", "account_id", how)
        return out.select("loan_number", "loan_amount", "primary_account_id",
                          "attributed_lead_id", "opened_at")
    job.__name__ = f"loans_to_accounts_{how}"
    job.__doc__ = f"{how} join of loans to borrower accounts."
    return job


loans_accounts_inner = loans_to_accounts("inner")
loans_accounts_left = loans_to_accounts("left")
loans_accounts_right = loans_to_accounts("right")
loans_accounts_outer = loans_to_accounts("outer")


def closings_of_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """For the leads of each month and source, how many led to a closed loan within 90, 180 and 365 days."""
    return outcomes.lead_cohort_closings(leads(spark, root), read_table(spark, root, "borrower_accounts"), _loans(spark, root),
                                         F.to_date(last_extract(spark, root)))


def changes_of_funnel(spark: SparkSession, root: str) -> DataFrame:
    """What each month's loan extracts changed in the branch funnel, after storing the funnel that they add up to."""
    changes = replace_table(monthly_funnel_changes(leads(spark, root), read_table(spark, root, "borrower_accounts"),
                                                   read_table(spark, root, "loan_files")), "funnel_changes")
    replace_table(changes.groupBy("branch_code").agg(*[F.sum(m).alias(m) for m in MEASURES]), "branch_funnel")
    return changes
