"""Research-leave reallocation: move leave salary and fringe from funding accounts to leave accounts.

A research-leave entry is a run result of the 'Research Leave' element with
Hours, Date and Reason inputs.  Its hours times the hourly rate (annual
salary / 1560 for nine-month salaries, / 2080 otherwise) are taken off the
accounts that funded the employee's leave-eligible salary in the pay period
of the leave date (from the payroll's calendar), pro rata to what each funding line carried, and charged to
the leave account of the employee's organisation; the fringe on each moved
amount follows at the funding allocation's fringe rate.

The pro-rata split is a window aggregate partitioned by leave entry: the
lines of one entry are one employee's distribution lines of one pay period, so a
partition never grows with the size of the run.  Amounts are computed exactly
in whole cents (multiply first, divide once, round half away from zero).
Both legs of every non-zero posting also go to the run's audit rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paygl.functions.columns import AMOUNT, round_money
from paygl.operators.allocation import cents, with_rounded_quotient
from paygl.operators.matching import attribute_pivot, fringe_account_lookup, in_set, resolved_ledger
from paygl.operators.posting import TAIL_JOB, address, double_entry, posting
from paygl.operators.temporal import covers
from paygl.params import (
    DEFAULT_CHART,
    LEAVE_SALARY_SET,
    NINE_MONTH_ANNUAL_HOURS,
    RESEARCH_LEAVE_ELEMENT,
    TWELVE_MONTH_ANNUAL_HOURS,
    RunParameters,
)
from paygl.plans.common import assignments_prefixed, elements_prefixed, in_period, query
from paygl.sources.scratch import written
from paygl.sources.tables import PayrollTables

SECTION_LEAVE = 6
LEAVE_DATE_FORMAT = "yyyy/MM/dd HH:mm:ss"
HOURS = "decimal(9,2)"
FOUR_BLANKS = "    "

ENTRY_COLUMNS = ("run_result_id", "assignment_id", "assignment_number", "full_name", "job_class",
                 "hours", "leave_date", "leave_account", "fringe_override", "element_link_id",
                 "link_start", "salary_change_date", "salary")


def leave_entry_rows(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Research-leave entries of a regular run, with leave account and the salary then in force.

    One row per (result, matching leave link version, salary change row on
    the latest date); an unapproved latest change drops the entry.
    """
    acts = t.pay_actions.filter(
        F.lit(p.is_regular) & (F.col("action_status") == "C") & (F.col("run_type") == "R")
        & (F.col("payroll_id") == p.payroll) & in_period(F.col("effective_date"), p)
    ).select("assignment_action_id", F.col("assignment_id").alias("action_assignment_id"),
             "effective_date")
    el = F.broadcast(elements_prefixed(t).filter(F.col("e_element_name") == RESEARCH_LEAVE_ELEMENT))
    rr = t.run_results.select("run_result_id", "assignment_action_id", "element_type_id",
                              "input_names", "input_values")
    rows = rr.join(el, rr["element_type_id"] == el["e_element_type_id"]).join(
        acts, "assignment_action_id")
    rows = rows.filter(covers(F.col("effective_date"), F.col("e_effective_start_date"),
                              F.col("e_effective_end_date")))
    asg = assignments_prefixed(t)
    rows = rows.join(asg, on=[rows["action_assignment_id"] == asg["a_assignment_id"],
                              covers(rows["effective_date"], asg["a_effective_start_date"],
                                     asg["a_effective_end_date"])])
    rows = attribute_pivot(rows).filter(F.col("complete") & ~F.col("hours_text").eqNullSafe("0"))
    rows = rows.withColumns({
        "hours": F.trim(F.col("hours_text")).try_cast(HOURS),
        "leave_date": F.to_date(F.try_to_timestamp(F.col("date_text"), F.lit(LEAVE_DATE_FORMAT))),
    }).filter(F.col("hours").isNotNull() & F.col("leave_date").isNotNull())
    links = t.element_links.select(
        F.col("element_link_id"), F.col("element_type_id").alias("l_element_type_id"),
        F.col("organization_id").alias("l_organization_id"),
        F.col("effective_start_date").alias("link_start"),
        F.col("effective_end_date").alias("link_end"),
        F.col("cost_allocation_keyflex_id").alias("l_keyflex"))
    alloc = t.cost_allocations.select(
        F.col("cost_allocation_keyflex_id").alias("l_keyflex"),
        F.substring("segment1", 1, 7).alias("leave_account"),
        F.substring(F.when(F.col("segment3") != "", F.col("segment3")), 1, 7)
        .alias("fringe_override"))
    links = F.broadcast(links.join(alloc, "l_keyflex"))
    rows = rows.join(links, on=[rows["element_type_id"] == links["l_element_type_id"],
                                rows["a_organization_id"] == links["l_organization_id"],
                                covers(rows["leave_date"], links["link_start"],
                                       links["link_end"])])
    return with_salary_on(rows, t).select(
        "run_result_id", F.col("a_assignment_id").alias("assignment_id"),
        F.col("a_assignment_number").alias("assignment_number"),
        F.col("a_full_name").alias("full_name"),
        F.substring("a_job_name", 1, 6).alias("job_class"), "hours", "leave_date",
        "leave_account", "fringe_override", "element_link_id", "link_start",
        "salary_change_date", "salary")


def with_salary_on(rows: DataFrame, t: PayrollTables) -> DataFrame:
    """Attach the salary change rows on the latest change date on or before the leave date.

    Each change is in force until the next later date of its assignment, so
    rows on one date all stay (ties repeat the entry); only approved rows
    survive, with no fallback to an earlier change.
    """
    later = Window.partitionBy("assignment_id").orderBy(F.unix_date("change_date")).rangeBetween(1, Window.unboundedFollowing)
    sal = t.salary_changes.select(
        F.col("assignment_id").alias("s_id"), F.col("change_date").alias("salary_change_date"),
        F.min("change_date").over(later).alias("s_next"), F.col("proposed_salary_n").alias("salary"), F.col("approved").alias("s_approved"))
    date = F.col("leave_date")
    return rows.join(sal, on=[rows["a_assignment_id"] == sal["s_id"], sal["salary_change_date"] <= date,
                              F.coalesce(date < sal["s_next"], F.lit(True))]).filter(F.col("s_approved") == "Y")


@query
def leave_entries(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Research-leave entries of a regular run with hours, leave date, leave account and salary."""
    return leave_entry_rows(t, p).select("run_result_id", "assignment_number", "job_class",
                                         "hours", "leave_date", "leave_account", "salary")


LEAVE_ENTRIES_SQL = """
WITH rl AS (
  SELECT r.run_result_id, s.assignment_id, s.assignment_number, substr(s.job_name, 1, 6) AS job_class,
         s.organization_id, r.element_type_id,
         r.input_values[list_position(r.input_names, 'Hours')] AS hours_text,
         r.input_values[list_position(r.input_names, 'Date')] AS date_text
  FROM run_results r
  JOIN pay_actions a ON a.assignment_action_id = r.assignment_action_id
  JOIN elements e ON e.element_type_id = r.element_type_id AND e.element_name = 'Research Leave'
   AND a.effective_date BETWEEN e.effective_start_date AND e.effective_end_date
  JOIN assignments s ON s.assignment_id = a.assignment_id
   AND a.effective_date BETWEEN s.effective_start_date AND s.effective_end_date
  WHERE $is_regular AND a.action_status = 'C' AND a.run_type = 'R' AND a.payroll_id = $payroll
    AND a.effective_date BETWEEN $start_date AND $end_date
    AND list_position(r.input_names, 'Hours') IS NOT NULL
    AND list_position(r.input_names, 'Date') IS NOT NULL
    AND list_position(r.input_names, 'Reason') IS NOT NULL),
parsed AS (
  SELECT *, TRY_CAST(trim(hours_text) AS DECIMAL(9,2)) AS hours,
         CAST(try_strptime(date_text, '%Y/%m/%d %H:%M:%S') AS DATE) AS leave_date
  FROM rl WHERE hours_text IS DISTINCT FROM '0'),
linked AS (
  SELECT p.*, substr(ca.segment1, 1, 7) AS leave_account
  FROM parsed p
  JOIN element_links l ON l.element_type_id = p.element_type_id AND l.organization_id = p.organization_id
   AND p.leave_date BETWEEN l.effective_start_date AND l.effective_end_date
  JOIN cost_allocations ca ON ca.cost_allocation_keyflex_id = l.cost_allocation_keyflex_id
  WHERE p.hours IS NOT NULL AND p.leave_date IS NOT NULL)
SELECT k.run_result_id, k.assignment_number, k.job_class, k.hours, k.leave_date, k.leave_account,
       sc.proposed_salary_n AS salary
FROM linked k
JOIN salary_changes sc ON sc.assignment_id = k.assignment_id AND sc.approved = 'Y'
 AND sc.change_date = (SELECT max(x.change_date) FROM salary_changes x
                       WHERE x.assignment_id = k.assignment_id AND x.change_date <= k.leave_date)
"""


def leave_salary_lines(t: PayrollTables) -> DataFrame:
    """Unreversed distribution lines of leave-eligible salary elements, with their month.

    The element set is tested on the element version in force on the last
    day of the line's month (the pay period end).
    """
    lines = t.distribution_lines.filter(F.col("reversal_entry_flag").isNull()).withColumns({
        "period_start": F.trunc("distribution_date", "month"),
        "period_end": F.last_day("distribution_date")})
    el = F.broadcast(elements_prefixed(t).filter(
        in_set(F.col("e_element_set_names"), LEAVE_SALARY_SET)))
    return lines.join(el, on=[lines["element_type_id"] == el["e_element_type_id"],
                              covers(lines["period_end"], el["e_effective_start_date"],
                                     el["e_effective_end_date"])])


@query
def monthly_funding_shares(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Each funding account's share of an assignment's monthly leave-eligible salary."""
    sums = leave_salary_lines(t).groupBy(
        "assignment_id", F.col("period_start").alias("month"), "gl_account", "gl_sub_account"
    ).agg(F.sum("distribution_amount").cast(AMOUNT).alias("amount"))
    total = F.sum("amount").over(Window.partitionBy("assignment_id", "month"))
    return sums.withColumn("share", F.when(total != 0, (F.col("amount") / total).cast("double")))


MONTHLY_FUNDING_SHARES_SQL = """
WITH s AS (
  SELECT d.assignment_id, CAST(date_trunc('month', d.distribution_date) AS DATE) AS month,
         d.gl_account, d.gl_sub_account, CAST(sum(d.distribution_amount) AS DECIMAL(19,2)) AS amount
  FROM distribution_lines d
  JOIN elements e ON e.element_type_id = d.element_type_id
   AND last_day(d.distribution_date) BETWEEN e.effective_start_date AND e.effective_end_date
   AND list_contains(e.element_set_names, 'Research Leave Salary Elements')
  WHERE d.reversal_entry_flag IS NULL
  GROUP BY 1, 2, 3, 4)
SELECT *, CASE WHEN sum(amount) OVER (PARTITION BY assignment_id, month) <> 0
               THEN CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY assignment_id, month) AS DOUBLE)
          END AS share
FROM s
"""


def entries_with_periods(entries: DataFrame, t: PayrollTables, p: RunParameters) -> DataFrame:
    """Leave entries with the payroll's pay period that holds their date; none or several stop the run.

    Identical entries (a salary change repeated in the log, for example) become
    one with a copy count, so that an entry's pro-rata window sees its lines
    once; postings are repeated by ``copies`` later.
    """
    calendar = t.pay_periods.filter(F.col("payroll_id") == p.payroll).agg(
        F.collect_list(F.struct("start_date", "end_date")).alias("calendar"))
    entries = entries.groupBy(*ENTRY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    held = entries.crossJoin(calendar).withColumn("periods", F.filter("calendar", lambda x: covers(F.col("leave_date"), x["start_date"], x["end_date"])))
    found = F.size("periods")
    # The copy count ties the test to the entries that are there in the end: no filter moves it to rows that go.
    checked = F.when((found == 1) & (F.col("copies") > 0), F.lit(True)).otherwise(F.raise_error(F.concat(
        F.lit("leave date "), F.col("leave_date").cast("string"), F.lit(" is in "), found.cast("string"),
        F.lit(f" pay periods of payroll {p.payroll}, expected exactly one"))).cast("boolean"))
    return held.where(checked).select("*", F.col("periods")[0]["start_date"].alias("period_start"),
                                      F.col("periods")[0]["end_date"].alias("period_end")).drop("calendar", "periods")


def distributed_entries(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Leave entries paired with the unreversed leave-salary lines of their pay period.

    The few entries are written first: their periods bound the dates that are
    read of the distribution lines.  The element set is tested on the element
    version in force at the period's end.
    """
    entries = t.shared(("leave_entries", p), lambda: written(
        entries_with_periods(leave_entry_rows(t, p), t, p), "leave-entries"))
    first, last = (entries.agg(x).scalar() for x in (F.min("period_start"), F.max("period_end")))
    lines = t.distribution_lines.filter(
        F.col("reversal_entry_flag").isNull() & covers(F.col("distribution_date"), first, last)).select(
        F.col("assignment_id").alias("d_assignment_id"), "pre_gen_dist_line_id", "element_type_id",
        "distribution_amount", "distribution_date", "gl_account", "gl_sub_account", "cost_allocation_keyflex_id")
    rows = entries.join(lines, on=[entries["assignment_id"] == lines["d_assignment_id"],
                                   covers(lines["distribution_date"], entries["period_start"], entries["period_end"])])
    el = F.broadcast(elements_prefixed(t).filter(in_set(F.col("e_element_set_names"), LEAVE_SALARY_SET)))
    rows = rows.join(el, on=[rows["element_type_id"] == el["e_element_type_id"],
                             covers(rows["period_end"], el["e_effective_start_date"], el["e_effective_end_date"])])
    alloc = t.cost_allocations.select(
        F.col("cost_allocation_keyflex_id").alias("f_keyflex"),
        F.col("segment1").alias("fund_segment1"), F.col("segment2").alias("fund_segment2"),
        F.col("segment4").alias("fund_fringe_rate_text"),
        F.col("segment5").alias("fund_fringe_object"))
    return rows.withColumn("salary_name", F.col("e_element_name")).join(alloc, rows["cost_allocation_keyflex_id"] == alloc["f_keyflex"])


@query
def leave_salary_distribution(t: PayrollTables, p: RunParameters) -> DataFrame:
    """For each leave entry, the unreversed leave-salary lines of its pay period."""
    return distributed_entries(t, p).select(
        "run_result_id", "assignment_number", "leave_date", "leave_account", "salary", "hours",
        "copies", "pre_gen_dist_line_id", "distribution_date", "distribution_amount",
        "salary_name", "gl_account", "gl_sub_account", "cost_allocation_keyflex_id",
        "fund_segment1", "fund_segment2", "fund_fringe_rate_text", "fund_fringe_object")


def allocated_leave(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Leave amount per funding line: round(line / entry total * hourly rate * hours).

    The entry total is a window sum partitioned by the entry; a total of
    zero leaves the amount NULL (reported, not posted).
    """
    rows = distributed_entries(t, p)
    entry_key = [F.col(c) for c in ENTRY_COLUMNS]
    total = F.sum("distribution_amount").over(Window.partitionBy(*entry_key))
    annual_hours = F.when(F.col("salary_name").contains("9"), F.lit(NINE_MONTH_ANNUAL_HOURS)) \
        .otherwise(F.lit(TWELVE_MONTH_ANNUAL_HOURS))
    rows = rows.withColumns({"entry_total": total, "annual_hours": annual_hours})
    numer = cents(F.col("distribution_amount")) * cents(F.col("salary")) * cents(F.col("hours"))
    denom = cents(F.col("entry_total")) * F.col("annual_hours") * 100
    rows = with_rounded_quotient(rows, numer, denom, "_leave_cents")
    fringe_rate = F.trim(F.col("fund_fringe_rate_text")).try_cast("decimal(7,4)")
    return rows.withColumns({
        "leave_amount": (F.col("_leave_cents") / 100).cast(AMOUNT),
        "fund_account": F.substring(F.coalesce(F.col("gl_account"), F.col("fund_segment1")), 1, 7),
        "fund_object": F.substring("fund_segment2", 1, 4),
        "fringe_object": F.substring("fund_fringe_object", 1, 4),
        "leave_fringe_rate": fringe_rate,
    }).drop("_leave_cents")


def _leave_postings(rows: DataFrame, step: int, category: str, debit: Column, credit: Column,
                    amount: Column) -> DataFrame:
    key = F.concat_ws("|", F.col("run_result_id").cast("string"),
                      F.col("element_link_id").cast("string"),
                      F.col("salary_change_date").cast("string"),
                      F.col("pre_gen_dist_line_id").cast("string"))
    out = rows.select(*posting(SECTION_LEAVE, key, step, category, debit, credit,
                               F.col("full_name"), amount, F.col("distribution_date"),
                               F.col("job_class")), F.col("copies"))
    return out.select("*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy")) \
        .drop("copies", "_copy")


def leave_salary_postings(alloc: DataFrame) -> DataFrame:
    """Debit the leave account (line's sub-account and object), credit the funding account."""
    debit = address(DEFAULT_CHART, F.col("leave_account"), F.col("gl_sub_account"),
                    F.col("fund_object"), F.col("assignment_number"), TAIL_JOB)
    credit = address(DEFAULT_CHART, F.col("fund_account"), None, F.col("fund_object"),
                     F.col("assignment_number"), TAIL_JOB)
    return _leave_postings(alloc.filter(F.col("leave_amount").isNotNull()), 1, "leave", debit,
                           credit, F.col("leave_amount"))


def with_leave_fringe(alloc: DataFrame, t: PayrollTables) -> DataFrame:
    """Fringe on the rounded leave amount, and the fringe account of the funding account.

    The fringe account comes from the leave link's override, else the
    ledger's fringe account of the funding account.
    """
    rows = fringe_account_lookup(alloc, F.broadcast(resolved_ledger(t.gl_accounts)),
                                 "fund_account", "fringe_override")
    return rows.withColumn("leave_fringe",
                           round_money(F.col("leave_amount") * F.col("leave_fringe_rate") / 100))


def leave_fringe_postings_of(fringed: DataFrame) -> DataFrame:
    """Debit the leave account on the fringe object, credit the funding fringe account."""
    debit = address(DEFAULT_CHART, F.col("leave_account"), F.col("gl_sub_account"),
                    F.col("fringe_object"), F.col("assignment_number"), TAIL_JOB)
    credit = address(DEFAULT_CHART, F.col("fringe_account"), None, F.col("fringe_object"),
                     F.col("assignment_number"), TAIL_JOB)
    ok = F.col("leave_fringe").isNotNull() & F.col("fringe_account").isNotNull()
    return _leave_postings(fringed.filter(ok), 2, "leave_fringe", debit, credit,
                           F.col("leave_fringe"))


def leave_exceptions_of(fringed: DataFrame) -> DataFrame:
    """Leave lines that cannot post: zero distribution total, no fringe rate or fringe account."""
    reasons = F.array(
        F.when(F.col("leave_amount").isNull(), F.lit("Zero Leave Distribution")),
        F.when(F.col("leave_amount").isNotNull() & F.col("leave_fringe").isNull(),
               F.lit("No Leave Fringe Rate")),
        F.when(F.col("leave_fringe").isNotNull() & (F.col("leave_fringe") != 0)
               & F.col("fringe_account").isNull(), F.lit("No Fringe Account")))
    rows = fringed.select("*", F.explode(reasons).alias("reason")).filter(
        F.col("reason").isNotNull())
    return rows.select("reason", F.lit("LEAVE").alias("rec_type"),
                       F.col("run_result_id").cast("string").alias("source_key"),
                       F.lit(2).alias("step"), F.col("fund_account").alias("account"),
                       "assignment_number", F.col("full_name").alias("name"),
                       F.col("salary_name").alias("element_name"),
                       F.col("leave_amount").cast("decimal(38,6)").alias("amount"))


def leave_section(t: PayrollTables, p: RunParameters) -> tuple[DataFrame, DataFrame]:
    """(postings, exceptions) of the research-leave reallocation."""
    fringed = with_leave_fringe(allocated_leave(t, p), t)
    postings = leave_salary_postings(fringed).unionByName(leave_fringe_postings_of(fringed))
    return postings, leave_exceptions_of(fringed)


@query
def leave_postings(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Journal legs moving leave salary from funding accounts to the leave account."""
    return double_entry(leave_salary_postings(allocated_leave(t, p)))


@query
def leave_fringe_postings(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Journal legs moving the fringe on reallocated leave salary."""
    return double_entry(leave_fringe_postings_of(with_leave_fringe(allocated_leave(t, p), t)))


def audit_rows(lines: DataFrame, p: RunParameters) -> DataFrame:
    """Both legs of each non-zero leave posting as audit rows stamped with the run.

    The credit leg's sub-account is four blanks, as the audit table keeps it.
    """
    return lines.select(
        F.lit(p.run_ts).cast("timestamp_ntz").alias("run_ts"),
        F.lit(p.run_id).cast("long").alias("run_id"), "chart", "account",
        F.when(F.col("leg") == 2, F.lit(FOUR_BLANKS)).otherwise(F.col("sub_account"))
        .alias("sub_account"),
        "object", F.col("document").alias("assignment_number"), "effective_date",
        F.col("description").alias("name"), "side", "amount", "job_class")


@query
def leave_audit_rows(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Audit rows of the run's research-leave postings, keyed by run id."""
    postings, _ = leave_section(t, p)
    return audit_rows(double_entry(postings), p)


@query
def leave_reallocation_job(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Journal legs of the research-leave reallocation (salary and fringe)."""
    postings, _ = leave_section(t, p)
    return double_entry(postings)
