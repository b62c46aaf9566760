"""Reporting mart: a calendar dimension, a client dimension and five fact tables.

The inputs are raw extracts of a smaller broking business (quotes, sales with insured
addresses, issue and change-request registers, a project plan). Every job is one pass of
column expressions over its input; clock-dependent columns take ``as_of`` so that results
are reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import (
    calendar_parts, col, due_horizon, elapsed_days, fiscal_label, fiscal_year, parse_duration_days, parse_money,
    parse_schedule_date, strip_to_null, to_date_flags, week_of_year, week_start,
)
from tessera.operators.numbering import surrogate_key
from tessera.operators.shape import first_per_key

DIM_DATE_COLUMNS = ["DateKey", "Date", "Year", "Quarter", "Month", "MonthName", "YearMonthSort", "WeekNumber",
                    "WeekStartDate", "FiscalYear", "FiscalYearLabel", "IsWTD", "IsYTD"]


def trim_all(c: str | Column) -> Column:
    """Remove all surrounding white space (not only spaces); null becomes ''."""
    return F.regexp_replace(F.coalesce(col(c), F.lit("")), r"^\s+|\s+$", "")


def dim_date(spark: SparkSession, start: str = "2025-06-01", end: str = "2026-06-30",
             as_of: str = "2026-01-15", fiscal_start_month: int = 7) -> DataFrame:
    """Daily calendar from ``start`` to ``end`` inclusive with 13 calendar columns.

    Weeks start on Monday and week 1 is the week holding 1 January; the fiscal year runs
    July–June and is named for the year it ends in. IsWTD and IsYTD (fiscal) mark days from
    the start of the week or fiscal year up to ``as_of``.
    """
    cal = date_range(spark, start, end)
    d = F.col("Date")
    parts = calendar_parts(d)
    flags = to_date_flags(d, as_of, fiscal_start_month)
    fy = fiscal_year(d, fiscal_start_month)
    return cal.select(
        parts["DateKey"].cast("bigint").alias("DateKey"), d,
        parts["Year"].cast("bigint").alias("Year"), parts["Quarter"].alias("Quarter"),
        parts["Month"].cast("bigint").alias("Month"), parts["MonthName"].alias("MonthName"),
        parts["YearMonthSort"].cast("bigint").alias("YearMonthSort"),
        week_of_year(d).cast("bigint").alias("WeekNumber"), week_start(d).alias("WeekStartDate"),
        fy.cast("bigint").alias("FiscalYear"), fiscal_label(fy).alias("FiscalYearLabel"),
        flags["IsWTD"].alias("IsWTD"), flags["IsYTD"].alias("IsYTD"))


def date_range(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, in a ``Date`` column."""
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    days = spark.range(1).select(F.datediff(e, s).alias("n")).first()["n"] + 1
    return spark.range(max(days, 0)).select(F.date_add(s, F.col("id").cast("int")).alias("Date"))


def dim_clients(quotes: DataFrame, sales: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """Client dimension from quotes, enriched with insured addresses from sales.

    Keeps the first quote row per raw insured name (``order`` decides which is first),
    then cleans the name (control characters out, trimmed, upper case) and the employee
    range, drops blank names, left-joins the sales addresses on the raw sales name, trims
    the address fields and adds a gapless ClientKey. Because names are cleaned after the
    de-duplication, two raw spellings of one client stay two rows, as in the source model.
    """
    order = order or [col(c) for c in quotes.columns]
    firsts = first_per_key(quotes.select(*[col(c) for c in quotes.columns]), ["Insured"], order)
    clients = firsts.select(
        F.upper(trim_all(F.regexp_replace(F.coalesce(col("Insured"), F.lit("")), r"\p{Cc}", ""))).alias("InsuredName"),
        strip_to_null(F.coalesce(col("NumberOfEmployees"), F.lit(""))).alias("EmployeeRange"))
    clients = clients.filter(F.col("InsuredName") != "")
    addr = sales.select(col("Insured Name").alias("__name"), col("Street No_").alias("StreetNumber"),
                        col("Street Name").alias("StreetName"), col("City/Suburb").alias("City"), col("State"),
                        col("Postcode"), col("GNAF"), col("Occupation_").alias("Occupation"),
                        col("Revenue").alias("InsuredRevenue"))
    joined = clients.join(addr, clients["InsuredName"] == addr["__name"], "left").drop("__name")
    trimmed = joined.select(
        "InsuredName", "EmployeeRange", trim_all("StreetNumber").alias("StreetNumber"),
        trim_all("StreetName").alias("StreetName"), trim_all("City").alias("City"),
        F.upper(trim_all("State")).alias("State"), trim_all("Postcode").alias("Postcode"),
        trim_all("GNAF").alias("GNAF"), trim_all("Occupation").alias("Occupation"),
        F.col("InsuredRevenue").cast("decimal(19,4)").alias("InsuredRevenue"))
    keyed = surrogate_key(trimmed, "ClientKey", [F.col(c).asc_nulls_first() for c in trimmed.columns])
    return keyed.select("ClientKey", "InsuredName", "EmployeeRange", "StreetNumber", "StreetName", "City", "State",
                        "Postcode", "GNAF", "Occupation", "InsuredRevenue")


def fact_sales(sales: DataFrame) -> DataFrame:
    """Sales transactions: 8 columns, trimmed text, null money as 0, 'Policy' subtotal rows
    removed (after trimming) and the risk class named ProductClass."""
    def money(c: str) -> Column:
        return F.coalesce(col(c).cast("decimal(19,4)"), F.lit(0).cast("decimal(19,4)"))

    out = sales.select(
        trim_all("Policy Number").alias("PolicyNumber"), col("Transaction Date").cast("date").alias("TransactionDate"),
        trim_all("Transaction Type").alias("TransactionType"), trim_all("Risk Class").alias("ProductClass"),
        trim_all("Invoice Number / Closing Reference").alias("InvoiceNumber"),
        money("Base Premium").alias("BasePremium"), money("TOTAL").alias("TotalPremium"),
        money("Commission").alias("Commission"))
    return out.filter(F.col("ProductClass") != "Policy")


def fact_quotes(quotes: DataFrame) -> DataFrame:
    """Quotes without test data (null TestData kept), money parsed from text, sorted by reference."""
    kept = quotes.filter(~F.coalesce(col("TestData") == "Yes", F.lit(False)))
    out = kept.select(
        trim_all("QuoteType").alias("QuoteType"), col("CreationDate").cast("date").alias("CreationDate"),
        col("LastModifiedDate").cast("date").alias("LastModifiedDate"), trim_all("PolicyNumber").alias("PolicyNumber"),
        trim_all("QuoteReference").alias("QuoteReference"), trim_all("QuoteStatus").alias("QuoteStatus"),
        parse_money("BasePremium").cast("decimal(19,4)").alias("BasePremium"),
        parse_money("TotalPremium").cast("decimal(19,4)").alias("TotalPremium"))
    return out.orderBy("QuoteReference")


def fact_issues(issues: DataFrame, as_of: str) -> DataFrame:
    """Issue register: trimmed, blank tickets dropped, IsOpen and DaysOpen (to the fix date,
    else to ``as_of`` while open, else null)."""
    out = issues.select(
        trim_all("Ticket Number").alias("TicketNumber"), col("Date").cast("date").alias("RaisedDate"),
        col("Date Fixed").cast("date").alias("FixedDate"), trim_all("Status").alias("Status"),
        trim_all("Description").alias("Description"), trim_all("Reporter").alias("Reporter"))
    out = out.filter(F.col("TicketNumber") != "")
    is_open = F.col("Status") == "Open"
    days = elapsed_days("RaisedDate", "FixedDate", is_open, as_of).cast("bigint")
    return out.select("TicketNumber", "RaisedDate", "FixedDate", "Status", is_open.alias("IsOpen"),
                      days.alias("DaysOpen"), "Description", "Reporter")


def fact_change_orders(changes: DataFrame) -> DataFrame:
    """Change requests: rows without a number dropped before trimming, null cost as 0, open
    unless Completed, Closed or Cancelled (so a blank status is open)."""
    number = col("Change Request Number")
    kept = changes.filter(number.isNotNull() & (number != ""))
    out = kept.select(
        trim_all("Change Request Number").alias("ChangeRequestNumber"),
        trim_all("Change Request").alias("ChangeRequestDesc"), trim_all("Status").alias("Status"),
        col("Approved date").cast("date").alias("ApprovedDate"),
        trim_all("Target Release Date to UAT").alias("TargetReleaseUAT"),
        col("Release Date _Actual Release to Prod_").cast("date").alias("ActualReleaseProd"),
        trim_all("Due date").alias("DueDateNote"),
        F.coalesce(col("Approved Cost").cast("decimal(19,4)"), F.lit(0).cast("decimal(19,4)")).alias("ApprovedCost"),
        trim_all("Cost Type").alias("CostType"), trim_all("% Completion | Time and Materials").alias("CompletionPct"),
        trim_all("Requirements and Acceptance Criteria").alias("Requirements"))
    is_open = ~F.col("Status").isin("Completed", "Closed", "Cancelled")
    return out.select("ChangeRequestNumber", "ChangeRequestDesc", "Status", is_open.alias("IsOpen"), "ApprovedDate",
                      "TargetReleaseUAT", "ActualReleaseProd", "DueDateNote", "ApprovedCost", "CostType",
                      "CompletionPct", "Requirements")


def fact_project_tasks(tasks: DataFrame, as_of: str) -> DataFrame:
    """Project plan: parsed schedule dates and durations, effective finish, criticality,
    horizon and days until finish as of ``as_of``, and a delay flag."""
    today = F.lit(as_of).cast("date")
    out = tasks.select(
        trim_all("Task Name").alias("TaskName"), parse_schedule_date(trim_all("Start")).alias("Start"),
        parse_schedule_date(trim_all("Finish")).alias("Finish"),
        parse_schedule_date(trim_all("Actual Finish")).alias("ActualFinish"),
        parse_schedule_date(trim_all("Baseline Deliverable Start")).alias("BaselineStart"),
        parse_schedule_date(trim_all("Baseline Deliverable Finish")).alias("BaselineFinish"),
        parse_duration_days("Duration").alias("Duration"), col("% Complete").cast("double").alias("PctComplete"),
        trim_all("Task Mode").alias("TaskMode"), trim_all("Resource Names").alias("ResourceNames"),
        trim_all("Critical").alias("Critical"), col("Predecessors").cast("bigint").alias("Predecessors"),
        trim_all("Notes").alias("Notes"))
    out = out.filter(F.col("TaskName") != "")
    eff = F.coalesce(F.col("ActualFinish"), F.col("Finish"))
    out = out.withColumn("EffectiveFinish", eff)
    days_until = F.datediff(F.col("EffectiveFinish"), today)
    actual = F.when(F.col("Start").isNotNull() & F.col("EffectiveFinish").isNotNull(),
                    F.datediff("EffectiveFinish", "Start").cast("double")).otherwise(F.col("Duration"))
    delayed = F.when(F.col("EffectiveFinish").isNull() | F.col("BaselineFinish").isNull(), F.lit(None)) \
        .otherwise(F.col("EffectiveFinish") > F.col("BaselineFinish"))
    return out.select(
        "TaskName", "Start", "Finish", "ActualFinish", "EffectiveFinish", "Duration", actual.alias("ActualDuration"),
        "PctComplete", due_horizon(days_until).alias("MilestoneHorizon"), days_until.cast("bigint").alias("DaysUntilFinish"),
        (F.col("Critical") == "Yes").alias("IsCritical"), delayed.cast("boolean").alias("IsDelayed"),
        "BaselineStart", "BaselineFinish", "TaskMode", "ResourceNames", "Critical", "Predecessors", "Notes")
