"""The reporting leads table, built from raw marketing leads.

Each lead gets its source name and its owner's officer and branch. Lead cost is
recorded as a negative amount (money spent), so adding it to loan profit gives
the net return of a lead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from loanlens.functions.money import MONEY, money
from loanlens.operators.joins import broadcast_if_small
from loanlens.operators.ordering import top_k_per_group

LEADS_COLUMNS = (
    "lead_id", "lead_cost", "is_blend_lead", "lead_source_name", "created_date",
    "loan_officer_name", "branch_code", "currently_renting", "desired_loan_amount",
    "desired_rate", "desired_rate_type", "desired_loan_term", "down_payment", "dti",
    "dti_decision", "existing_mortgage_balance", "existing_mortgage_monthly_payment",
    "existing_rate_type", "first_time_home_buyer", "has_bankruptcy", "has_foreclosure",
    "intended_property_use", "lead_type", "desired_loan_purpose", "is_va_eligible",
    "needs_realtor", "new_home_value", "property_state", "property_city",
    "preferred_language", "quoted_rate", "referral_source_details", "refinance_type",
    "is_self_employed", "borrower_state", "utm_campaign", "utm_medium", "utm_source",
    "utm_term",
)

MONEY_COLUMNS = ("desired_loan_amount", "down_payment", "existing_mortgage_balance",
                 "existing_mortgage_monthly_payment", "new_home_value")

# Upper bound on rows of a dimension table that may be broadcast to every task.
DIMENSION_BROADCAST_ROWS = 1_000_000


def leads_table(lead_records: DataFrame, lead_sources: DataFrame, lead_owners: DataFrame,
                since_year: int = 2020) -> DataFrame:
    """Build the reporting leads table (one row per lead created in ``since_year`` or later).

    Repeated deliveries of a lead collapse into one row. Source and owner are
    left joins, so a lead whose source or owner is unknown keeps null names. The
    two dimension tables are broadcast only after their row counts are checked.
    """
    start = F.lit(dt.datetime(since_year, 1, 1)).cast("timestamp_ntz")
    leads = top_k_per_group(lead_records.filter(F.col("created_at") >= start), "lead_id", "created_at", 1,
                            rank_col="_place", keep_null_keys=True)
    sources = broadcast_if_small(
        lead_sources.select(F.col("source_id").alias("_source_id"),
                            F.col("source_name").alias("lead_source_name")),
        DIMENSION_BROADCAST_ROWS)
    owners = broadcast_if_small(
        lead_owners.select(F.col("owner_id").alias("_owner_id"),
                           F.col("officer_name").alias("loan_officer_name"),
                           F.col("branch_code").alias("_owner_branch")),
        DIMENSION_BROADCAST_ROWS)
    joined = (leads
              .join(sources, F.col("lead_source_id") == F.col("_source_id"), "left")
              .join(owners, F.col("owner_id") == F.col("_owner_id"), "left"))
    exprs = {
        "lead_cost": (-money("cost")).cast(MONEY),
        "is_blend_lead": F.when(F.col("blend_application_id").isNotNull(), 1).otherwise(0),
        "created_date": F.to_date("created_at"),
        "branch_code": F.col("_owner_branch"),
    }
    for c in MONEY_COLUMNS:
        exprs[c] = money(c)
    return joined.select(*[exprs.get(c, F.col(c)).alias(c) for c in LEADS_COLUMNS])


# DuckDB statement of the leads table over views lead_records, lead_sources and
# lead_owners, used as an independent check of the Spark job.
LEADS_TABLE_SQL = """
WITH l AS (
  SELECT * FROM lead_records WHERE created_at >= TIMESTAMP '2020-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY lead_id) = 1
)
SELECT l.lead_id, CAST(-CAST(l.cost AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS lead_cost,
  CASE WHEN l.blend_application_id IS NOT NULL THEN 1 ELSE 0 END::INTEGER AS is_blend_lead,
  s.source_name AS lead_source_name, CAST(l.created_at AS DATE) AS created_date,
  o.officer_name AS loan_officer_name, o.branch_code AS branch_code,
  l.currently_renting, CAST(l.desired_loan_amount AS DECIMAL(18,2)) AS desired_loan_amount,
  l.desired_rate, l.desired_rate_type, l.desired_loan_term,
  CAST(l.down_payment AS DECIMAL(18,2)) AS down_payment, l.dti, l.dti_decision,
  CAST(l.existing_mortgage_balance AS DECIMAL(18,2)) AS existing_mortgage_balance,
  CAST(l.existing_mortgage_monthly_payment AS DECIMAL(18,2)) AS existing_mortgage_monthly_payment,
  l.existing_rate_type, l.first_time_home_buyer, l.has_bankruptcy, l.has_foreclosure,
  l.intended_property_use, l.lead_type, l.desired_loan_purpose, l.is_va_eligible,
  l.needs_realtor, CAST(l.new_home_value AS DECIMAL(18,2)) AS new_home_value,
  l.property_state, l.property_city, l.preferred_language, l.quoted_rate,
  l.referral_source_details, l.refinance_type, l.is_self_employed, l.borrower_state,
  l.utm_campaign, l.utm_medium, l.utm_source, l.utm_term
FROM l
LEFT JOIN lead_sources s ON s.source_id = l.lead_source_id
LEFT JOIN lead_owners o ON o.owner_id = l.owner_id
"""
