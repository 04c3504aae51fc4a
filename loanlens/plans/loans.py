"""The reporting loans table, built from raw loan-file extracts.

A loan file is extracted many times as it moves through origination; the most
recent extract is the current state of the loan. The loans table keeps one row
per loan from its current extract, for loans started in or after a cutoff year,
with milestone dates, milestone volumes and the two net-income columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from loanlens.functions.money import MONEY, money, percent_of, rate
from loanlens.operators.ordering import top_k_per_group

# Milestone date columns of the loans table and the raw timestamps they come from.
MILESTONE_SOURCES = {
    "started_date": "file_started_at",
    "pre_approval_date": "pre_approval_printed_at",
    "application_date": "application_taken_at",
    "lock_date": "lock_at",
    "closing_date": "closing_completed_at",
    "denial_date": "denied_at",
    "rate_lock_expiration_date": "rate_lock_expires_at",
    "greenlight_approval_date": "greenlight_approved_at",
}

# Volume columns: loan amount when the milestone date is set, else 0.
VOLUME_DATES = {
    "pre_approval_volume": "pre_approval_date",
    "application_volume": "application_date",
    "lock_volume": "lock_date",
    "closed_volume": "closing_date",
}

MONEY_COLUMNS = (
    "loan_amount", "subject_property_purchase_price", "subject_property_appraised_value",
    "down_payment", "annual_income", "monthly_debts",
)

# Output columns of the loans table, in order.
LOANS_COLUMNS = (
    "loan_number", "branch_code", "loan_officer", "loan_amount", "started_date",
    "pre_approval_date", "pre_approval_volume", "application_date", "application_volume",
    "lock_date", "lock_volume", "closing_date", "closed_volume", "credit_score", "dti", "ltv",
    "last_completed_milestone", "underwriter_name", "loan_processor", "buyers_agent_name",
    "sellers_agent_name", "subject_property_street", "subject_property_state",
    "subject_property_city", "subject_property_type", "subject_property_purchase_price",
    "subject_property_appraised_value", "down_payment", "intended_property_use",
    "lien_position", "loan_program", "loan_program_type", "loan_term", "loan_type",
    "rate_type", "loan_purpose", "note_rate", "denial_date", "lead_detail",
    "outside_lead_source", "self_employed", "rate_lock_expiration_date", "annual_income",
    "monthly_debts", "greenlight_approval_date", "referral_name", "primary_account_id",
    "front_end_net", "back_end_net",
)

# Profit columns that travel with a loan into lead attribution; not part of the
# reporting table itself.
PROFIT_COLUMNS = ("loan_level_expenses", "loan_level_revenue", "commission_expenses", "total_profit")


def current_extracts(loan_files: DataFrame, key: str = "loan_number",
                     version: str = "extracted_at", where: Column | None = None) -> DataFrame:
    """One row per loan: the values of its extract with the greatest ``version``.

    Exact repeats of an extract collapse into one. Whole rows are ranked, so an
    extract is shuffled with one copy of its version, and columns that a later
    step doesn't use are pruned down to the Parquet scan. Each task keeps only
    its newest extract of a loan before the shuffle on the loan key. An extract
    without a version never counts; a loan that has no other keeps its key alone.

    With ``where``, a condition on an extract, loans whose current extract fails
    it keep only key and version. Extracts that fail it can still outdate others,
    so they are shuffled too, but without their values.
    """
    wanted = F.col(version).isNotNull() if where is None else F.col(version).isNotNull() & where
    rows = loan_files.select(*[F.col(c) if c in (key, version) else F.when(wanted, F.col(c)).alias(c) for c in loan_files.columns])
    return top_k_per_group(rows, key, version, 1, rank_col="_place", keep_null_keys=True).drop("_place")


def _retail(channel: Column, retail_label: str) -> Column:
    return F.lower(F.trim(channel)) == F.lit(retail_label.lower())


def _started_since(year: int) -> Column:
    return F.col("file_started_at") >= F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp")


def shape_loans(current: DataFrame, since_year: int = 2020, retail_label: str = "Retail",
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Turn current extracts into loans-table rows (see module docstring).

    ``keep`` names extra raw columns (for example :data:`PROFIT_COLUMNS`) to carry
    along after the reporting columns, money columns as decimals.
    """
    rows = current.filter(_started_since(since_year))
    exprs: dict[str, Column] = {}
    for out, src in MILESTONE_SOURCES.items():
        exprs[out] = F.to_date(F.col(src))
    for c in MONEY_COLUMNS:
        exprs[c] = money(c)
    amount = money("loan_amount")
    closed = F.col("closing_completed_at").isNotNull()
    for vol, date_col in VOLUME_DATES.items():
        src = MILESTONE_SOURCES[date_col]
        exprs[vol] = F.when(F.col(src).isNotNull(), amount).otherwise(F.lit(0).cast(MONEY))
    exprs["front_end_net"] = F.when(
        closed & _retail(F.col("channel"), retail_label),
        percent_of(rate("front_bps_company") - rate("front_bps_branch"), amount))
    exprs["back_end_net"] = F.when(closed, percent_of(rate("hedge_spread"), amount))
    out = [exprs.get(c, F.col(c)).alias(c) for c in LOANS_COLUMNS]
    out += [money(c).alias(c) if c in PROFIT_COLUMNS else F.col(c) for c in keep]
    return rows.select(*out)


def loans_table(loan_files: DataFrame, since_year: int = 2020, retail_label: str = "Retail",
                keep: tuple[str, ...] = (), where: Column | None = None) -> DataFrame:
    """Build the reporting loans table from raw loan-file extracts.

    Keeps each loan's current extract, then loans whose file was started in
    ``since_year`` or later. Dates are the calendar dates of the milestone
    timestamps; milestone volumes are the amount when the milestone is reached
    and 0 otherwise; ``front_end_net`` applies to closed retail loans and
    ``back_end_net`` to all closed loans, both exact to the cent. ``where``, a
    condition on the raw columns of the current extract, leaves out other loans
    before they are shuffled.
    """
    wanted = _started_since(since_year) if where is None else _started_since(since_year) & where
    return shape_loans(current_extracts(loan_files, where=wanted), since_year, retail_label, keep)


# DuckDB statement of the loans table over a view named loan_files, used as an
# independent check of the Spark job.
LOANS_TABLE_SQL = """
WITH cur AS (
  SELECT * FROM loan_files
  QUALIFY row_number() OVER (PARTITION BY loan_number ORDER BY extracted_at DESC) = 1
)
SELECT loan_number, branch_code, loan_officer,
  CAST(loan_amount AS DECIMAL(18,2)) AS loan_amount,
  CAST(file_started_at AS DATE) AS started_date,
  CAST(pre_approval_printed_at AS DATE) AS pre_approval_date,
  CASE WHEN pre_approval_printed_at IS NOT NULL THEN CAST(loan_amount AS DECIMAL(18,2)) ELSE 0 END::DECIMAL(18,2) AS pre_approval_volume,
  CAST(application_taken_at AS DATE) AS application_date,
  CASE WHEN application_taken_at IS NOT NULL THEN CAST(loan_amount AS DECIMAL(18,2)) ELSE 0 END::DECIMAL(18,2) AS application_volume,
  CAST(lock_at AS DATE) AS lock_date,
  CASE WHEN lock_at IS NOT NULL THEN CAST(loan_amount AS DECIMAL(18,2)) ELSE 0 END::DECIMAL(18,2) AS lock_volume,
  CAST(closing_completed_at AS DATE) AS closing_date,
  CASE WHEN closing_completed_at IS NOT NULL THEN CAST(loan_amount AS DECIMAL(18,2)) ELSE 0 END::DECIMAL(18,2) AS closed_volume,
  credit_score, dti, ltv, last_completed_milestone, underwriter_name, loan_processor,
  buyers_agent_name, sellers_agent_name, subject_property_street, subject_property_state,
  subject_property_city, subject_property_type,
  CAST(subject_property_purchase_price AS DECIMAL(18,2)) AS subject_property_purchase_price,
  CAST(subject_property_appraised_value AS DECIMAL(18,2)) AS subject_property_appraised_value,
  CAST(down_payment AS DECIMAL(18,2)) AS down_payment,
  intended_property_use, lien_position, loan_program, loan_program_type, loan_term, loan_type,
  rate_type, loan_purpose, note_rate,
  CAST(denied_at AS DATE) AS denial_date,
  lead_detail, outside_lead_source, self_employed,
  CAST(rate_lock_expires_at AS DATE) AS rate_lock_expiration_date,
  CAST(annual_income AS DECIMAL(18,2)) AS annual_income,
  CAST(monthly_debts AS DECIMAL(18,2)) AS monthly_debts,
  CAST(greenlight_approved_at AS DATE) AS greenlight_approval_date,
  referral_name, primary_account_id,
  CASE WHEN closing_completed_at IS NOT NULL AND lower(trim(channel)) = 'retail'
       THEN CAST(round((CAST(front_bps_company AS DECIMAL(12,3)) - CAST(front_bps_branch AS DECIMAL(12,3)))
                       * CAST(loan_amount AS DECIMAL(18,2)) * 0.01::DECIMAL(3,2), 2) AS DECIMAL(18,2)) END AS front_end_net,
  CASE WHEN closing_completed_at IS NOT NULL
       THEN CAST(round(CAST(hedge_spread AS DECIMAL(12,3)) * CAST(loan_amount AS DECIMAL(18,2))
                       * 0.01::DECIMAL(3,2), 2) AS DECIMAL(18,2)) END AS back_end_net
FROM cur
WHERE file_started_at >= TIMESTAMP '2020-01-01 00:00:00'
"""
