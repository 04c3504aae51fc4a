"""DuckDB statements of the loan jobs, used by the tests as independent checks.

Each statement runs over views named after the source tables and restates the
job's result in plain SQL.
"""

from loanlens.plans.loans import LOANS_COLUMNS, LOANS_TABLE_SQL


def over_loans(select: str) -> str:
    """Prefix a statement over ``L`` with the loans-table definition."""
    return f"WITH L AS ({LOANS_TABLE_SQL})\n{select}"


def _group(fn: str) -> str:
    return over_loans(f"SELECT branch_code, {fn} AS loan_amount FROM L "
                      "WHERE branch_code IS NOT NULL GROUP BY branch_code")


GROUP_SQL = {
    "min": _group("min(loan_amount)"),
    "max": _group("max(loan_amount)"),
    "sum": _group("coalesce(sum(loan_amount), 0)::DECIMAL(28,2)"),
    "count": _group("count(loan_amount)"),
    "mean": _group("avg(loan_amount::DOUBLE)"),
    "median": _group("median(loan_amount::DOUBLE)"),
    "std": _group("stddev_samp(loan_amount::DOUBLE)"),
    "nunique": _group("count(DISTINCT loan_amount)"),
}

CLOSED_UNITS_SQL = over_loans("""
SELECT branch_code, closing_units, closed_volume,
  row_number() OVER (ORDER BY closed_volume DESC, branch_code ASC)::INTEGER AS rank
FROM (SELECT branch_code, count(*) AS closing_units,
        coalesce(sum(closed_volume), 0)::DECIMAL(28,2) AS closed_volume
      FROM L WHERE closing_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
        AND branch_code IS NOT NULL
      GROUP BY branch_code)
""")

TOTAL_CLOSED_VOLUME_SQL = over_loans(
    "SELECT coalesce(sum(closed_volume), 0)::DECIMAL(28,2) AS closed_volume FROM L")

LOAN_COUNTS_SQL = over_loans(
    "SELECT count(*) AS rows, count(closing_date) AS closed_rows FROM L")

SELECTED_COLUMNS_SQL = over_loans(
    "SELECT loan_number, closing_date, branch_code, loan_amount FROM L")

LOAN_TO_INCOME_SQL = over_loans(
    "SELECT loan_number, loan_amount::DOUBLE / nullif(annual_income::DOUBLE, 0) AS loan_to_income FROM L")

APPRAISED_ABOVE_PRICE_SQL = over_loans(
    "SELECT loan_number, coalesce(subject_property_appraised_value > subject_property_purchase_price, false)"
    " AS appraised_above_price FROM L")

NOTE_RATE_BPS_SQL = over_loans("SELECT loan_number, note_rate * 100 AS note_rate_bps FROM L")

CLOSED_SINCE_SQL = over_loans(
    "SELECT loan_number, coalesce(closing_date >= DATE '2024-07-01', false) AS closed_since_july FROM L")

FILTER_SQL = {
    "purpose_is": over_loans("SELECT * FROM L WHERE loan_purpose = 'Purchase'"),
    "purpose_is_not": over_loans("SELECT * FROM L WHERE loan_purpose IS DISTINCT FROM 'Purchase'"),
    "amount_above": over_loans("SELECT * FROM L WHERE loan_amount > 400000"),
    "score_below": over_loans("SELECT * FROM L WHERE credit_score < 620"),
    "closed_on_or_after": over_loans("SELECT * FROM L WHERE closing_date >= DATE '2024-01-01'"),
    "rate_at_most": over_loans("SELECT * FROM L WHERE note_rate <= 5.5"),
    "officer_contains": over_loans("SELECT * FROM L WHERE contains(lower(loan_officer), 'tas')"),
    "not_closed": over_loans("SELECT * FROM L WHERE closing_date IS NULL"),
    "has_score": over_loans("SELECT * FROM L WHERE credit_score IS NOT NULL"),
    "score_at_least_fraction": over_loans("SELECT * FROM L WHERE credit_score >= 700.5"),
    "started_since_year": over_loans("SELECT * FROM L WHERE started_date >= DATE '2023-01-01'"),
    "reached_milestone": over_loans("SELECT * FROM L WHERE lock_date IS NOT NULL"),
    "branch_scope": over_loans("SELECT * FROM L WHERE branch_code = 'BR007'"),
    "started_recently": over_loans(
        "SELECT * FROM L WHERE started_date BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'"),
}

LARGEST_LOANS_SQL = over_loans("""
SELECT *, row_number() OVER (ORDER BY loan_amount DESC NULLS LAST, loan_number)::INTEGER AS rank
FROM L ORDER BY loan_amount DESC NULLS LAST, loan_number LIMIT 10""")

LOWEST_SCORES_SQL = over_loans("""
SELECT *, row_number() OVER (ORDER BY credit_score ASC NULLS LAST, loan_number)::INTEGER AS rank
FROM L ORDER BY credit_score ASC NULLS LAST, loan_number LIMIT 10""")

LOAN_PAGE_SQL = over_loans("""
SELECT *, (SELECT count(*) FROM L) AS total FROM L ORDER BY loan_number LIMIT 50 OFFSET 100""")

LARGEST_PER_BRANCH_SQL = over_loans("""
SELECT branch_code, rank, loan_number, loan_amount FROM (
  SELECT branch_code, loan_number, loan_amount,
    row_number() OVER (PARTITION BY branch_code ORDER BY loan_amount DESC NULLS LAST, loan_number)::INTEGER AS rank
  FROM L WHERE branch_code IS NOT NULL) WHERE rank <= 3""")

CLOSING_PART_SQL = {
    part: over_loans(f"SELECT loan_number, {fn}(closing_date)::INTEGER AS closing_date_{part} FROM L")
    for part, fn in (("year", "year"), ("month", "month"), ("day", "day"))
}

MONTHLY_CLOSED_SQL = over_loans("""
SELECT branch_code, year(closing_date)::INTEGER AS year, month(closing_date)::INTEGER AS month,
  count(*) AS closing_units, coalesce(sum(closed_volume), 0)::DECIMAL(28,2) AS closed_volume
FROM L WHERE closing_date IS NOT NULL AND branch_code IS NOT NULL GROUP BY ALL""")

TOP_CLOSERS_SQL = over_loans("""
SELECT branch_code, rank, loan_officer, closing_units, closed_volume FROM (
  SELECT *, row_number() OVER (PARTITION BY branch_code ORDER BY closed_volume DESC, loan_officer)::INTEGER AS rank
  FROM (SELECT branch_code, loan_officer, count(*) AS closing_units,
          coalesce(sum(closed_volume), 0)::DECIMAL(28,2) AS closed_volume
        FROM L WHERE year(closing_date) = 2024 AND branch_code IS NOT NULL AND loan_officer IS NOT NULL
        GROUP BY ALL)) WHERE rank <= 3""")

EXPIRING_LOCKS_SQL = over_loans("""
SELECT loan_number, branch_code, loan_officer, rate_lock_expiration_date,
  (rate_lock_expiration_date - DATE '2025-06-30')::INTEGER AS days_left
FROM L WHERE lock_date IS NOT NULL AND closing_date IS NULL AND denial_date IS NULL
  AND rate_lock_expiration_date BETWEEN DATE '2025-06-30' AND DATE '2025-07-14'""")

MILESTONE_UNITS_SQL = over_loans("""
SELECT branch_code,
  count(started_date) AS started_units,
  coalesce(sum(loan_amount) FILTER (WHERE started_date IS NOT NULL), 0)::DECIMAL(28,2) AS started_volume,
  count(pre_approval_date) AS pre_approval_units,
  coalesce(sum(loan_amount) FILTER (WHERE pre_approval_date IS NOT NULL), 0)::DECIMAL(28,2) AS pre_approval_volume,
  count(greenlight_approval_date) AS greenlight_approval_units,
  coalesce(sum(loan_amount) FILTER (WHERE greenlight_approval_date IS NOT NULL), 0)::DECIMAL(28,2) AS greenlight_approval_volume,
  count(application_date) AS application_units,
  coalesce(sum(loan_amount) FILTER (WHERE application_date IS NOT NULL), 0)::DECIMAL(28,2) AS application_volume,
  count(lock_date) AS lock_units,
  coalesce(sum(loan_amount) FILTER (WHERE lock_date IS NOT NULL), 0)::DECIMAL(28,2) AS lock_volume,
  count(closing_date) AS closing_units,
  coalesce(sum(loan_amount) FILTER (WHERE closing_date IS NOT NULL), 0)::DECIMAL(28,2) AS closed_volume
FROM L WHERE branch_code IS NOT NULL GROUP BY branch_code""")

COUNT_ALL_COLUMNS_SQL = over_loans(
    "SELECT " + ", ".join(f"count({c}) AS {c}" for c in LOANS_COLUMNS) + " FROM L")

CYCLE_TIMES_SQL = over_loans("""
SELECT branch_code, milestone, count(*) AS units, avg(days) AS mean_days, median(days)::DOUBLE AS median_days
FROM (SELECT branch_code, unnest(['pre_approval', 'greenlight_approval', 'application', 'lock', 'closing']) AS milestone,
        unnest([pre_approval_date - started_date, greenlight_approval_date - started_date,
                application_date - started_date, lock_date - started_date, closing_date - started_date]) AS days FROM L)
WHERE branch_code IS NOT NULL AND days IS NOT NULL GROUP BY branch_code, milestone
""")

OFFICER_SCORECARD_SQL = over_loans("""
SELECT loan_officer, count(loan_number) AS loan_number, coalesce(sum(loan_amount), 0)::DECIMAL(28,2) AS loan_amount,
  coalesce(sum(closed_volume), 0)::DECIMAL(28,2) AS closed_volume, max(closing_date) AS closing_date,
  first(branch_code ORDER BY started_date, loan_number) FILTER (WHERE branch_code IS NOT NULL) AS branch_code
FROM L WHERE loan_officer IS NOT NULL GROUP BY loan_officer
""")
