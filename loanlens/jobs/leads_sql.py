"""DuckDB statements of the lead and attribution jobs, used by the tests as
independent checks. They run over views named after the source tables."""

from loanlens.plans.leads import LEADS_TABLE_SQL
from loanlens.plans.loans import LOANS_TABLE_SQL

_PROFIT = """, CAST(loan_level_expenses AS DECIMAL(18,2)) AS loan_level_expenses,
  CAST(loan_level_revenue AS DECIMAL(18,2)) AS loan_level_revenue,
  CAST(commission_expenses AS DECIMAL(18,2)) AS commission_expenses,
  CAST(total_profit AS DECIMAL(18,2)) AS total_profit
FROM cur"""

# The loans table with the four profit columns the funnel sums.
LOANS_WITH_PROFIT_SQL = LOANS_TABLE_SQL.replace("\nFROM cur", _PROFIT, 1)


def over_tables(select: str) -> str:
    """Prefix a statement with the leads table ``E`` and the loans table ``L``."""
    return f"WITH E AS ({LEADS_TABLE_SQL}), L AS ({LOANS_WITH_PROFIT_SQL})\n{select}"


def _loan_account_join(how: str) -> str:
    return over_tables(f"""
SELECT L.loan_number, L.loan_amount, coalesce(L.primary_account_id, a.account_id) AS primary_account_id,
  a.attributed_lead_id, a.opened_at
FROM L {how} JOIN borrower_accounts a ON L.primary_account_id = a.account_id""")


JOIN_SQL = {how: _loan_account_join(how.upper() if how != "outer" else "FULL OUTER")
            for how in ("inner", "left", "right", "outer")}

BRIDGE_SQL = over_tables("""
SELECT E.lead_id, a.account_id, L.loan_number, E.branch_code, E.lead_source_name, L.loan_amount
FROM E JOIN borrower_accounts a ON E.lead_id = a.attributed_lead_id
JOIN L ON a.account_id = L.primary_account_id""")

ANTI_SQL = over_tables("""
SELECT lead_id, branch_code, lead_source_name, created_date FROM E
WHERE lead_id NOT IN (
  SELECT a.attributed_lead_id FROM borrower_accounts a JOIN L ON a.account_id = L.primary_account_id
  WHERE a.attributed_lead_id IS NOT NULL)""")


def funnel_sql(*keys: str, same_branch: bool = False) -> str:
    """The conversion funnel grouped by lead columns; ``same_branch`` leaves out loans of other branches."""
    key, of_leads, of_totals = (", ".join(prefix + k for k in keys) for prefix in ("", "E.", "t."))
    set_keys = " AND ".join(f"E.{k} IS NOT NULL" for k in keys)
    only = " AND L.branch_code = E.branch_code" if same_branch else ""
    m = ""
    for name, date_col, vol in (("pre_approval", "pre_approval_date", "pre_approval_volume"),
                                ("greenlight_approval", "greenlight_approval_date",
                                 "greenlight_approval_volume"),
                                ("application", "application_date", "application_volume"),
                                ("lock", "lock_date", "lock_volume"),
                                ("closing", "closing_date", "closed_volume")):
        m += (f"  count({date_col}) AS {name}_units,\n"
              f"  coalesce(sum(loan_amount) FILTER (WHERE {date_col} IS NOT NULL), 0)::DECIMAL(28,2)"
              f" AS {vol},\n")
    sums = ",\n".join(f"  coalesce(sum({c}), 0)::DECIMAL(28,2) AS {c}" for c in (
        "front_end_net", "back_end_net", "loan_level_expenses", "loan_level_revenue",
        "commission_expenses", "total_profit"))
    return over_tables(f"""
, lead_totals AS (
  SELECT {key}, count(*) AS lead_units, coalesce(sum(lead_cost), 0)::DECIMAL(28,2) AS lead_cost
  FROM E WHERE {set_keys} GROUP BY {key}),
pairs AS (
  SELECT {of_leads}, L.* EXCLUDE (branch_code)
  FROM E JOIN borrower_accounts a ON E.lead_id = a.attributed_lead_id
  JOIN L ON a.account_id = L.primary_account_id WHERE {set_keys}{only}),
pair_totals AS (
  SELECT {key}, count(*) AS started_units,
  coalesce(sum(loan_amount), 0)::DECIMAL(28,2) AS started_volume,
{m}{sums}
  FROM pairs GROUP BY {key})
SELECT {of_totals}, t.lead_units, t.lead_cost, p.started_units, p.started_volume,
  p.pre_approval_units, p.pre_approval_volume, p.greenlight_approval_units,
  p.greenlight_approval_volume, p.application_units, p.application_volume, p.lock_units,
  p.lock_volume, p.closing_units, p.closed_volume, p.front_end_net, p.back_end_net,
  p.loan_level_expenses, p.loan_level_revenue, p.commission_expenses,
  (p.total_profit + t.lead_cost)::DECIMAL(28,2) AS total_profit
FROM lead_totals t LEFT JOIN pair_totals p USING ({key})""").replace(
        "\n, lead_totals", ", lead_totals", 1)


BRANCH_USER_FUNNEL_SQL = funnel_sql("branch_code", "lead_source_name", same_branch=True)

SOURCE_PAYBACK_SQL = f"""
SELECT *,
  -- whole cents, as a double can't hold a half cent exactly
  CASE WHEN closing_units > 0 THEN -sign(lead_cost) * 0.01::DECIMAL(3,2)
    * (((200 * abs(lead_cost))::BIGINT + closing_units) // (2 * closing_units)) END::DECIMAL(28,2) AS cost_per_closed_unit,
  row_number() OVER (ORDER BY total_profit DESC NULLS LAST, lead_source_name)::INTEGER AS rank
FROM ({funnel_sql("lead_source_name")})"""

HIDDEN_ROWS_SQL = over_tables("""
SELECT r.dataset, r.branch_code, count(*) AS hidden_rows,
  (SELECT min(division_name) FROM divisions WHERE lower(trim(division_name)) = lower(trim(r.branch_code))) AS likely_branch
FROM (SELECT 'loans' AS dataset, branch_code FROM L UNION ALL SELECT 'leads', branch_code FROM E) r
WHERE NOT EXISTS (SELECT 1 FROM divisions d WHERE d.division_name = r.branch_code)
GROUP BY r.dataset, r.branch_code""")
