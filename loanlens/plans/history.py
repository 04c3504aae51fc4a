"""The loans table at any past moment, kept as versions with the time for which each held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from loanlens.plans.loans import LOANS_COLUMNS, LOANS_TABLE_SQL, shape_loans

OPEN_STAGES = ("pre_approval", "greenlight_approval", "application", "lock")
VERSION_COLUMNS = ("loan_number", "valid_from", "valid_to", *[c for c in LOANS_COLUMNS if c != "loan_number"])


def loan_history(loan_files: DataFrame, since_year: int = 2020, retail_label: str = "Retail") -> DataFrame:
    """Every version of each loan's row in the loans table, from ``valid_from`` up to before ``valid_to``.

    A version holds from the extract that brought it until one that changes any
    column; null as ``valid_to`` says that it still holds. Extracts that change
    nothing start no version. While a loan's start lies before ``since_year`` the
    loans table leaves it out, which is a gap between its versions. One shuffle by
    loan serves all steps, and a loan has only a handful of extracts.
    """
    rows = shape_loans(loan_files, 1, retail_label, keep=("extracted_at",))
    extracts = Window.partitionBy("loan_number").orderBy("extracted_at")
    state = F.struct(*LOANS_COLUMNS)
    changed = rows.withColumn("before", F.lag(state).over(extracts)).filter(~state.eqNullSafe(F.col("before"))).drop("before")
    spans = changed.withColumn("valid_to", F.lead("extracted_at").over(extracts)).withColumnRenamed("extracted_at", "valid_from")
    return spans.filter(F.year("started_date") >= since_year).select(*VERSION_COLUMNS)


def loans_as_of(history: DataFrame, moments: DataFrame) -> DataFrame:
    """Each row of ``moments`` (loan_number, moment, ...) with the loan's columns as they were then.

    They are null where the loan had no row at that moment.
    """
    asked = moments.withColumnRenamed("loan_number", "asked_number")
    held = (F.col("asked_number") == F.col("loan_number")) & (F.col("valid_from") <= F.col("moment")) & (
        F.col("valid_to").isNull() | (F.col("moment") < F.col("valid_to")))
    joined = asked.join(history, held, "left")
    return joined.select(F.col("asked_number").alias("loan_number"), *[c for c in moments.columns if c != "loan_number"],
                         *[c for c in VERSION_COLUMNS if c != "loan_number"])


def month_end_open_loans(history: DataFrame, last_extract, by: str = "branch_code") -> DataFrame:
    """Open loans and their volume per group and stage at every month end, as known on that day.

    A version that held at the last moment of a month counts for it. Only those
    without a closing or denial are spread over their months; the stage is the
    last milestone that the version has a date for.
    """
    month = lambda moment: F.year(moment) * 12 + F.month(moment) - 1
    spread = (history.filter("closing_date IS NULL AND denial_date IS NULL").dropna(subset=[by])
              .withColumns({"first": month("valid_from"), "last": F.coalesce(month("valid_to") - 1, month(last_extract))})
              .filter(F.col("first") <= F.col("last")))
    stage = F.coalesce(*[F.when(F.col(f"{name}_date").isNotNull(), F.lit(name)) for name in reversed(OPEN_STAGES)], F.lit("started"))
    held = spread.select(by, stage.alias("stage"), "loan_amount", F.explode(F.sequence("first", "last")).alias("m"))
    end = F.last_day(F.make_date(F.floor(F.col("m") / 12).cast("int"), F.col("m") % 12 + 1, F.lit(1)))
    return (held.groupBy("m", by, "stage").agg(F.count(F.lit(1)).alias("units"),
                                               F.coalesce(F.sum("loan_amount"), F.lit(0)).cast("decimal(28,2)").alias("volume"))
            .select(end.alias("month_end"), by, "stage", "units", "volume"))


# DuckDB statement of the history: all extracts shaped like the loans table, neighbours compared.
LOAN_HISTORY_SQL = f"""
WITH V AS ({LOANS_TABLE_SQL.replace("PARTITION BY loan_number ORDER BY", "PARTITION BY loan_number, extracted_at ORDER BY")
            .replace("FROM cur", ", extracted_at FROM cur").split("WHERE file_started_at")[0]}),
C AS (SELECT *, ROW({", ".join(LOANS_COLUMNS)}) AS state FROM V),
K AS (SELECT * FROM C WINDOW w AS (PARTITION BY loan_number ORDER BY extracted_at)
      QUALIFY row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w),
H AS (SELECT *, extracted_at AS valid_from, lead(extracted_at) OVER (PARTITION BY loan_number ORDER BY extracted_at) AS valid_to FROM K)
SELECT {", ".join(VERSION_COLUMNS)} FROM H WHERE started_date >= DATE '2020-01-01'
"""

MONTH_END_SQL = f"""
WITH H AS ({LOAN_HISTORY_SQL}),
M AS (SELECT last_day(unnest(generate_series(date_trunc('month', min(extracted_at)), date_trunc('month', max(extracted_at)), INTERVAL 1 MONTH))::DATE) AS month_end
      FROM loan_files)
SELECT month_end, branch_code, CASE WHEN lock_date IS NOT NULL THEN 'lock' WHEN application_date IS NOT NULL THEN 'application'
    WHEN greenlight_approval_date IS NOT NULL THEN 'greenlight_approval' WHEN pre_approval_date IS NOT NULL THEN 'pre_approval'
    ELSE 'started' END AS stage, count(*) AS units, coalesce(sum(loan_amount), 0)::DECIMAL(28,2) AS volume
FROM M JOIN H ON valid_from < month_end + 1 AND (valid_to IS NULL OR valid_to >= month_end + 1)
WHERE closing_date IS NULL AND denial_date IS NULL AND branch_code IS NOT NULL GROUP BY ALL
"""
