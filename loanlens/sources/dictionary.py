"""Data dictionaries: each dataset column's declared type, description and aliases.

Conforming a dataset casts every column to its declared type and attaches the
description and aliases as field metadata, which survives a Parquet round
trip. Describing a view lists, for the columns it still has, the dictionary
entry or, for a derived column, its engine type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

# Declared type tags and the Spark types they conform to; money columns use
# decimal(18,2) in place of float.
DECLARED_TYPES = {
    "str": T.StringType(), "int": T.LongType(), "float": T.DoubleType(), "money": T.DecimalType(18, 2),
    "bit": T.IntegerType(), "date": T.DateType(), "datetime": T.TimestampNTZType(),
}

# Loans dictionary: column, declared type, description, aliases.
LOANS_DICTIONARY = [
    ("loan_number", "str", "Identifier of the loan file", ["loan id"]),
    ("branch_code", "str", "Code of the branch that owns the loan", ["branch"]),
    ("loan_officer", "str", "Loan officer assigned to the file", ["officer", "LO"]),
    ("loan_amount", "money", "Principal amount of the loan; summed it gives volume", ["volume"]),
    ("started_date", "date", "Date the loan file was started", ["start date"]),
    ("pre_approval_date", "date", "Date the pre-approval was first printed", []),
    ("pre_approval_volume", "money", "Loan amount when pre-approved, else 0", []),
    ("application_date", "date", "Date the application was taken", []),
    ("application_volume", "money", "Loan amount when an application was taken, else 0", []),
    ("lock_date", "date", "Date the rate was locked", ["locked date"]),
    ("lock_volume", "money", "Loan amount when locked, else 0", []),
    ("closing_date", "date", "Date the loan closed", ["funded date"]),
    ("closed_volume", "money", "Loan amount when closed, else 0", []),
    ("credit_score", "int", "Borrower credit score", ["FICO"]),
    ("dti", "float", "Debt-to-income ratio", []),
    ("ltv", "float", "Loan-to-value ratio", []),
    ("last_completed_milestone", "str", "Latest milestone the file completed", []),
    ("underwriter_name", "str", "Underwriter of the file", []),
    ("loan_processor", "str", "Processor of the file", []),
    ("buyers_agent_name", "str", "Buyer's real-estate agent", []),
    ("sellers_agent_name", "str", "Seller's real-estate agent", []),
    ("subject_property_street", "str", "Street of the financed property", []),
    ("subject_property_state", "str", "State of the financed property", []),
    ("subject_property_city", "str", "City of the financed property", []),
    ("subject_property_type", "str", "Kind of property financed", []),
    ("subject_property_purchase_price", "money", "Purchase price of the property", []),
    ("subject_property_appraised_value", "money", "Appraised value of the property", []),
    ("down_payment", "money", "Down payment", []),
    ("intended_property_use", "str", "Occupancy: primary, second home or investment", []),
    ("lien_position", "str", "First or subordinate lien", []),
    ("loan_program", "str", "Loan program", []),
    ("loan_program_type", "str", "Family of the loan program", []),
    ("loan_term", "int", "Term in months", []),
    ("loan_type", "str", "Loan type such as conventional or government", []),
    ("rate_type", "str", "Fixed or adjustable rate", []),
    ("loan_purpose", "str", "Purchase or refinance", []),
    ("note_rate", "float", "Interest rate on the note", ["rate"]),
    ("denial_date", "date", "Date the loan was denied", []),
    ("lead_detail", "str", "Free-text detail of the originating lead", []),
    ("outside_lead_source", "str", "Lead source outside the marketing system", []),
    ("self_employed", "str", "Whether the borrower is self-employed", []),
    ("rate_lock_expiration_date", "date", "Date the rate lock expires", []),
    ("annual_income", "money", "Borrower annual income", []),
    ("monthly_debts", "money", "Borrower monthly debt payments", []),
    ("greenlight_approval_date", "date", "Date of the greenlight approval", []),
    ("referral_name", "str", "Who referred the borrower", []),
    ("primary_account_id", "str", "Borrower account of the loan; links it to a lead", []),
    ("front_end_net", "money", "Front-end margin income of a closed retail loan", []),
    ("back_end_net", "money", "Hedge income of a closed loan", []),
]

# Leads dictionary: column, declared type, description, aliases.
LEADS_DICTIONARY = [
    ("lead_id", "str", "Identifier of the lead", []),
    ("lead_cost", "money", "Cost of the lead, negative", ["spend"]),
    ("is_blend_lead", "bit", "1 when an online application is linked", []),
    ("lead_source_name", "str", "Marketing source of the lead", ["source"]),
    ("created_date", "datetime", "Date the lead was created", []),
    ("loan_officer_name", "str", "Officer owning the lead", ["officer"]),
    ("branch_code", "str", "Branch of the owning officer", ["branch"]),
    ("currently_renting", "bit", "Borrower currently rents", []),
    ("desired_loan_amount", "money", "Amount the borrower asked for", []),
    ("desired_rate", "float", "Rate the borrower asked for", []),
    ("desired_rate_type", "str", "Rate type the borrower asked for", []),
    ("desired_loan_term", "int", "Term the borrower asked for, in months", []),
    ("down_payment", "money", "Planned down payment", []),
    ("dti", "float", "Debt-to-income ratio", []),
    ("dti_decision", "int", "Debt-to-income screening outcome", []),
    ("existing_mortgage_balance", "money", "Balance of the current mortgage", []),
    ("existing_mortgage_monthly_payment", "money", "Payment of the current mortgage", []),
    ("existing_rate_type", "str", "Rate type of the current mortgage", []),
    ("first_time_home_buyer", "int", "Borrower buys a first home", []),
    ("has_bankruptcy", "bit", "Borrower has a bankruptcy", []),
    ("has_foreclosure", "bit", "Borrower has a foreclosure", []),
    ("intended_property_use", "str", "Planned occupancy", []),
    ("lead_type", "str", "Kind of lead", []),
    ("desired_loan_purpose", "str", "Purchase or refinance", []),
    ("is_va_eligible", "bit", "Borrower is eligible for a veterans loan", []),
    ("needs_realtor", "bit", "Borrower needs an agent", []),
    ("new_home_value", "money", "Value of the home to buy", []),
    ("property_state", "str", "State of the property", []),
    ("property_city", "str", "City of the property", []),
    ("preferred_language", "str", "Language the borrower prefers", []),
    ("quoted_rate", "float", "Rate quoted to the borrower", []),
    ("referral_source_details", "str", "Free-text referral detail", []),
    ("refinance_type", "str", "Kind of refinance", []),
    ("is_self_employed", "bit", "Borrower is self-employed", []),
    ("borrower_state", "str", "State where the borrower lives", []),
    ("utm_campaign", "str", "Campaign tag of the lead's visit", []),
    ("utm_medium", "str", "Medium tag of the lead's visit", []),
    ("utm_source", "str", "Source tag of the lead's visit", []),
    ("utm_term", "str", "Search term tag of the lead's visit", []),
]

DICTIONARIES = {"loans": LOANS_DICTIONARY, "leads": LEADS_DICTIONARY}


def conform(df: DataFrame, dictionary) -> DataFrame:
    """Cast each dictionary column to its declared type and attach its metadata.

    Columns the dictionary does not know are kept as they are.
    """
    entries = {name: (tag, desc, aliases) for name, tag, desc, aliases in dictionary}
    cols = []
    for field in df.schema.fields:
        if field.name not in entries:
            cols.append(F.col(field.name))
            continue
        tag, desc, aliases = entries[field.name]
        meta = {"declared_type": tag, "description": desc, "aliases": list(aliases)}
        cols.append(F.col(field.name).cast(DECLARED_TYPES[tag]).alias(field.name, metadata=meta))
    return df.select(*cols)


def dictionary_frame(spark: SparkSession, dictionary) -> DataFrame:
    """The dictionary as a small table (column, declared_type, description, aliases)."""
    return spark.createDataFrame(
        [(n, t, d, list(a)) for n, t, d, a in dictionary],
        "column string, declared_type string, description string, aliases array<string>")


def column_profile(df: DataFrame, dictionary) -> DataFrame:
    """One row per column of ``df``: type, description, filled rows, least and greatest value.

    Columns that the dictionary doesn't know have their engine type and no
    description. NaN counts as null. Numbers are given as doubles, texts and
    dates as text. All columns are measured in one pass.
    """
    known = {name: ("float" if tag == "money" else tag, text) for name, tag, text, _ in dictionary}
    measures, rows = [], []
    for i, field in enumerate(df.schema.fields):
        value, kind = F.col(f"`{field.name}`"), field.dataType
        if isinstance(kind, (T.DoubleType, T.FloatType)):
            value = F.nanvl(value, F.lit(None).cast(kind))
        measures += [F.count(value).alias(f"filled_{i}"), F.min(value).alias(f"min_{i}"), F.max(value).alias(f"max_{i}")]
        tag, text = known.get(field.name, (kind.simpleString(), None))
        is_number = isinstance(kind, T.NumericType)
        end = lambda which, number: (F.col(f"{which}_{i}") if is_number == number else F.lit(None)).cast("double" if number else "string")
        rows.append(F.struct(
            F.lit(field.name).alias("column_name"), F.lit(tag).alias("type"), F.lit(text).cast("string").alias("description"),
            F.col(f"filled_{i}").alias("filled"), end("min", True).alias("min_number"), end("max", True).alias("max_number"),
            end("min", False).alias("min_text"), end("max", False).alias("max_text")))
    return df.agg(*measures).select(F.inline(F.array(*rows)))


def describe_view(spark: SparkSession, view: DataFrame, dictionary) -> DataFrame:
    """For each column still in ``view``: its dictionary entry, or its engine type when derived, and its filled rows."""
    fields = spark.createDataFrame(
        [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(view.schema.fields)],
        "ordinal int, column string, engine_type string")
    filled = column_profile(view, dictionary).select(F.col("column_name").alias("column"), "filled")
    described = fields.join(dictionary_frame(spark, dictionary), "column", "left").join(filled, "column")
    return described.select(
        "ordinal", "column",
        F.coalesce("declared_type", F.col("engine_type")).alias("type"),
        "description", "aliases", F.col("declared_type").isNull().alias("derived"), "filled"
    ).orderBy("ordinal")
