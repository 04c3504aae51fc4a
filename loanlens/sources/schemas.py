"""Declared schemas of the raw source tables.

Jobs read sources with these schemas rather than inferring them, so a type
drift in an upstream extract fails loudly instead of changing results.
Timestamps of loans and leads are wall-clock values without a zone, so that
their dates don't depend on the session's time zone; money arrives as double and is converted
to decimals by the jobs that do arithmetic on it.
"""

from pyspark.sql import types as T

_S, _D, _L, _I, _TS, _B = (T.StringType(), T.DoubleType(), T.LongType(),
                           T.IntegerType(), T.TimestampType(), T.BooleanType())

_WALL = T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LOAN_FILES = _struct(
    ("loan_number", _S), ("branch_code", _S), ("loan_officer", _S), ("loan_amount", _D),
    ("file_started_at", _WALL), ("pre_approval_printed_at", _WALL), ("application_taken_at", _WALL),
    ("lock_at", _WALL), ("closing_completed_at", _WALL), ("credit_score", _L), ("dti", _D),
    ("ltv", _D), ("last_completed_milestone", _S), ("underwriter_name", _S),
    ("loan_processor", _S), ("buyers_agent_name", _S), ("sellers_agent_name", _S),
    ("subject_property_street", _S), ("subject_property_state", _S),
    ("subject_property_city", _S), ("subject_property_type", _S),
    ("subject_property_purchase_price", _D), ("subject_property_appraised_value", _D),
    ("down_payment", _D), ("intended_property_use", _S), ("lien_position", _S),
    ("loan_program", _S), ("loan_program_type", _S), ("loan_term", _L), ("loan_type", _S),
    ("rate_type", _S), ("loan_purpose", _S), ("note_rate", _D), ("denied_at", _WALL),
    ("lead_detail", _S), ("outside_lead_source", _S), ("self_employed", _S),
    ("rate_lock_expires_at", _WALL), ("annual_income", _D), ("monthly_debts", _D),
    ("greenlight_approved_at", _WALL), ("referral_name", _S), ("primary_account_id", _S),
    ("channel", _S), ("front_bps_company", _D), ("front_bps_branch", _D),
    ("hedge_spread", _D), ("loan_level_revenue", _D), ("loan_level_expenses", _D),
    ("commission_expenses", _D), ("total_profit", _D), ("extracted_at", _WALL),
)

LEAD_RECORDS = _struct(
    ("lead_id", _S), ("cost", _D), ("blend_application_id", _S), ("lead_source_id", _S),
    ("created_at", _WALL), ("owner_id", _S), ("currently_renting", _I),
    ("desired_loan_amount", _D), ("desired_rate", _D), ("desired_loan_term", _L),
    ("desired_rate_type", _S), ("down_payment", _D), ("dti", _D), ("dti_decision", _L),
    ("existing_mortgage_balance", _D), ("existing_mortgage_monthly_payment", _D),
    ("existing_rate_type", _S), ("first_time_home_buyer", _L), ("has_bankruptcy", _I),
    ("has_foreclosure", _I), ("intended_property_use", _S), ("lead_type", _S),
    ("desired_loan_purpose", _S), ("is_va_eligible", _I), ("needs_realtor", _I),
    ("new_home_value", _D), ("property_state", _S), ("property_city", _S),
    ("preferred_language", _S), ("quoted_rate", _D), ("referral_source_details", _S),
    ("refinance_type", _S), ("is_self_employed", _I), ("borrower_state", _S),
    ("utm_campaign", _S), ("utm_medium", _S), ("utm_source", _S), ("utm_term", _S),
)

BORROWER_ACCOUNTS = _struct(
    ("account_id", _S), ("attributed_lead_id", _S), ("opened_at", _TS), ("account_name", _S),
)

LEAD_SOURCES = _struct(("source_id", _S), ("source_name", _S), ("is_paid", _B))

LEAD_OWNERS = _struct(
    ("owner_id", _S), ("owner_kind", _S), ("officer_name", _S), ("branch_code", _S),
)

DIVISIONS = _struct(
    ("division_id", _L), ("division_name", _S), ("is_active", _B), ("manager_id", _L),
)

BRANCH_OFFICES = _struct(("office_id", _L), ("office_name", _S), ("division_id", _L))

EMPLOYEES = _struct(("employee_id", _L), ("employee_name", _S), ("title", _S))

KNOWLEDGE_FILES = _struct(
    ("file_id", _L), ("kind", _S), ("file_name", _S), ("title", _S), ("description", _S),
    ("body", _S), ("loaded_at", _TS),
)

TOOL_CALL = _struct(("id", _S), ("name", _S), ("args", _S))
TOOL_MESSAGE = _struct(("call_id", _S), ("text", _S))

CHAT_MESSAGES = _struct(
    ("message_id", _L), ("request_id", _L), ("session_id", _S), ("user_id", _S),
    ("position", _I), ("source", _S), ("message", _S), ("steps_taken", _S),
    ("tool_calls", T.ArrayType(TOOL_CALL)), ("tool_messages", T.ArrayType(TOOL_MESSAGE)),
    ("sent_at", _TS),
)

AUDIT_EVENTS = _struct(
    ("event_id", _L), ("log_stream", _S), ("user_id", _S), ("session_id", _S),
    ("event_ms", _L), ("message", _S), ("ingested_at", _TS),
)

EMBEDDINGS = _struct(
    ("vec_id", _L), ("embedding", T.ArrayType(T.FloatType())), ("label", _I),
)

SCHEMAS = {
    "loan_files": LOAN_FILES,
    "lead_records": LEAD_RECORDS,
    "borrower_accounts": BORROWER_ACCOUNTS,
    "lead_sources": LEAD_SOURCES,
    "lead_owners": LEAD_OWNERS,
    "divisions": DIVISIONS,
    "branch_offices": BRANCH_OFFICES,
    "employees": EMPLOYEES,
    "knowledge_files": KNOWLEDGE_FILES,
    "chat_messages": CHAT_MESSAGES,
    "audit_events": AUDIT_EVENTS,
    "embeddings": EMBEDDINGS,
}
