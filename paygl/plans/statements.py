"""Statements over all periods: yearly wages, fringe recovery, year-end accruals and pay after a termination."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygl.functions.columns import (
    AMOUNT,
    blank_to_null,
    credit_positive,
    debit_positive,
    distribution_sign,
    month_start,
    prefix,
    rate,
    round_money,
    sum_money_where,
)
from paygl.operators.temporal import covers
from paygl.params import RunParameters
from paygl.plans.common import query
from paygl.plans.review import versions
from paygl.sources.tables import PayrollTables

GROSS, PRE_TAX, TAXES, OTHER_DEDUCTIONS, REIMBURSEMENTS = (1, 2), (30,), (31,), (28, 32, 36), (35,)
EMPLOYER_COSTS = (29, 33)


def version_at(name: str, date: str) -> Column:
    """The gathered version that covers a date; of several, the one that starts last."""
    return F.array_max(F.filter(name, lambda v: covers(F.col(date), v["start"], v["end"])))


def classified_costs(t: PayrollTables, action_types: tuple[str, ...], classes: tuple[int, ...]) -> DataFrame:
    """Costs of completed actions of these types whose element is of these classes on the action's date.

    Results of elements that never are of these classes are left out before the
    costs meet them.  Results and actions grow with the costs and are merged with
    them at any size; actions come last, so that an action's costs lie together
    when they are summed.
    """
    actions = t.pay_actions.filter((F.col("action_status") == "C") & F.col("action_type").isin(*action_types)).select(
        "assignment_action_id", "assignment_id", "payroll_id", "effective_date")
    elements = F.broadcast(versions(t.elements, "element_type_id", "elements", F.col("classification_id")).filter(
        F.exists("elements", lambda v: v["classification_id"].isin(*classes))))
    results = t.run_results.select("run_result_id", "element_type_id").join(elements.select("element_type_id"), "element_type_id", "left_semi")
    return (t.costs.filter(F.col("balance_or_cost") == "C")
            .select("assignment_action_id", "run_result_id", "debit_or_credit", "costed_value")
            .join(results.hint("merge"), "run_result_id").join(actions.hint("merge"), "assignment_action_id")
            .join(elements, "element_type_id")
            .withColumn("class", version_at("elements", "effective_date")["classification_id"]).drop("elements")
            .filter(F.col("class").isin(*classes)))


def fringe_lines(t: PayrollTables) -> DataFrame:
    """Unreversed distribution lines with their signed amount, funding account and fringe in cents.

    A line without an allocation, or with a rate that can't be read, has no fringe.
    """
    allocations = t.cost_allocations.select(
        "cost_allocation_keyflex_id", prefix("segment1", 7).alias("own_account"), blank_to_null("segment8").isNotNull().alias("splits"),
        rate("segment4").alias("full_rate"), rate("segment6").alias("partial_rate"))
    lines = t.distribution_lines.filter(F.col("reversal_entry_flag").isNull() & (F.col("adjustment") == "N"))
    percent = F.when((F.col("partial_fringe") == "Y") & F.col("splits"), F.col("partial_rate")).otherwise(F.col("full_rate"))
    amount = distribution_sign("distribution_amount", "dr_cr_flag")
    return lines.join(allocations, "cost_allocation_keyflex_id", "left").select(
        "assignment_id", "distribution_date", "header_effective_date", amount.alias("amount"),
        F.coalesce(blank_to_null("gl_account"), "own_account").alias("account"),
        F.coalesce(round_money(amount * percent / 100), F.lit(0).cast(AMOUNT)).alias("fringe"))


@query
def annual_wage_statements(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Each person's yearly gross, pre-tax deductions, taxable pay, taxes, other deductions, reimbursements and net."""
    people = t.assignments.groupBy("assignment_id").agg(F.max_by("person_id", "effective_start_date").alias("person_id")).hint("merge")
    costs = classified_costs(t, ("C", "B"), GROSS + PRE_TAX + TAXES + OTHER_DEDUCTIONS + REIMBURSEMENTS)
    paid, taken = debit_positive("costed_value", "debit_or_credit"), credit_positive("costed_value", "debit_or_credit")
    sums = {"gross": (GROSS, paid), "pre_tax": (PRE_TAX, taken), "taxes": (TAXES, taken),
            "other_deductions": (OTHER_DEDUCTIONS, taken), "reimbursements": (REIMBURSEMENTS, paid)}
    per_assignment = costs.groupBy("assignment_id", F.year("effective_date").alias("year")).agg(
        *(sum_money_where(F.col("class").isin(*classes), value).alias(name) for name, (classes, value) in sums.items()))
    totals = per_assignment.join(people, "assignment_id").groupBy("person_id", "year").agg(
        *(F.sum(name).cast(AMOUNT).alias(name) for name in sums), F.count("*").alias("assignments"))
    taxable = F.col("gross") - F.col("pre_tax")
    net = taxable + F.col("reimbursements") - F.col("taxes") - F.col("other_deductions")
    return totals.select("person_id", "year", "gross", "pre_tax", taxable.cast(AMOUNT).alias("taxable"), "taxes", "other_deductions",
                         "reimbursements", net.cast(AMOUNT).alias("net"), "assignments")


ANNUAL_WAGE_STATEMENTS_SQL = """
WITH people AS (SELECT assignment_id, arg_max(person_id, effective_start_date) AS person_id FROM assignments GROUP BY 1),
c AS (
  SELECT o.person_id, year(a.effective_date) AS year, a.assignment_id,
         CASE WHEN k.debit_or_credit = 'C' THEN -k.costed_value ELSE k.costed_value END AS paid,
         CASE WHEN k.debit_or_credit = 'D' THEN -k.costed_value ELSE k.costed_value END AS taken,
         (SELECT arg_max(e.classification_id, e.effective_start_date) FROM elements e WHERE e.element_type_id = r.element_type_id
          AND a.effective_date BETWEEN e.effective_start_date AND e.effective_end_date) AS class
  FROM costs k JOIN pay_actions a USING (assignment_action_id) JOIN run_results r USING (run_result_id)
  JOIN people o ON o.assignment_id = a.assignment_id
  WHERE k.balance_or_cost = 'C' AND a.action_status = 'C' AND a.action_type IN ('C', 'B')),
s AS (
  SELECT person_id, year, coalesce(sum(paid) FILTER (class IN (1, 2)), 0) AS gross, coalesce(sum(taken) FILTER (class = 30), 0) AS pre_tax,
         coalesce(sum(taken) FILTER (class = 31), 0) AS taxes, coalesce(sum(taken) FILTER (class IN (28, 32, 36)), 0) AS other_deductions,
         coalesce(sum(paid) FILTER (class = 35), 0) AS reimbursements, count(DISTINCT assignment_id) AS assignments
  FROM c WHERE class IN (1, 2, 28, 30, 31, 32, 35, 36) GROUP BY 1, 2)
SELECT person_id, CAST(year AS INT) AS year, CAST(gross AS DECIMAL(19,2)) AS gross, CAST(pre_tax AS DECIMAL(19,2)) AS pre_tax,
       CAST(gross - pre_tax AS DECIMAL(19,2)) AS taxable, CAST(taxes AS DECIMAL(19,2)) AS taxes,
       CAST(other_deductions AS DECIMAL(19,2)) AS other_deductions, CAST(reimbursements AS DECIMAL(19,2)) AS reimbursements,
       CAST(gross + reimbursements - pre_tax - taxes - other_deductions AS DECIMAL(19,2)) AS net, assignments FROM s
"""


@query
def fringe_recovery(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Fringe charged to funding accounts against the employer taxes and liabilities it covers, per payroll and month."""
    payrolls = versions(t.assignments, "assignment_id", "payrolls", F.col("payroll_id"))
    none = F.lit(0).cast(AMOUNT)
    # Summed per assignment and day first, so that few rows meet the assignments.
    charged = fringe_lines(t).groupBy("assignment_id", "distribution_date", month_start("header_effective_date").alias("month")).agg(
        F.sum("fringe").alias("fringe_charged")).join(payrolls, "assignment_id", "left").select(
        version_at("payrolls", "distribution_date")["payroll_id"].alias("payroll_id"), "month", "fringe_charged", none.alias("employer_cost"))
    costs = classified_costs(t, ("C",), EMPLOYER_COSTS).select(
        "payroll_id", month_start("effective_date").alias("month"), none.alias("fringe_charged"),
        debit_positive("costed_value", "debit_or_credit").alias("employer_cost"))
    sums = charged.unionByName(costs).groupBy("payroll_id", "month").agg(
        *(F.coalesce(F.sum(c), none).cast(AMOUNT).alias(c) for c in ("fringe_charged", "employer_cost")))
    return sums.withColumn("gap", (F.col("fringe_charged") - F.col("employer_cost")).cast(AMOUNT))


_FRINGE_LINES_SQL = """
  SELECT d.*, k.segment1, CASE WHEN d.dr_cr_flag = 'D' THEN d.distribution_amount ELSE -d.distribution_amount END AS amount,
         coalesce(TRY_CAST(trim(CASE WHEN d.partial_fringe = 'Y' AND k.segment8 <> '' THEN k.segment6 ELSE k.segment4 END)
                           AS DECIMAL(7,4)), 0) AS rate
  FROM distribution_lines d LEFT JOIN cost_allocations k USING (cost_allocation_keyflex_id)
  WHERE d.reversal_entry_flag IS NULL AND d.adjustment = 'N'"""
_FRINGE_SQL = "round(CAST(amount * rate AS DECIMAL(28,6)) * CAST(0.01 AS DECIMAL(3,2)), 2)"

FRINGE_RECOVERY_SQL = f"""
WITH lines AS ({_FRINGE_LINES_SQL}),
both_sides AS (
  SELECT (SELECT arg_max(a.payroll_id, a.effective_start_date) FROM assignments a WHERE a.assignment_id = l.assignment_id
          AND l.distribution_date BETWEEN a.effective_start_date AND a.effective_end_date) AS payroll_id,
         date_trunc('month', header_effective_date) AS month, {_FRINGE_SQL} AS fringe, 0 AS cost FROM lines l
  UNION ALL
  SELECT a.payroll_id, date_trunc('month', a.effective_date), 0, CASE WHEN c.debit_or_credit = 'C' THEN -c.costed_value ELSE c.costed_value END
  FROM costs c JOIN pay_actions a USING (assignment_action_id) JOIN run_results r USING (run_result_id)
  WHERE c.balance_or_cost = 'C' AND a.action_type = 'C' AND a.action_status = 'C'
    AND (SELECT arg_max(e.classification_id, e.effective_start_date) FROM elements e WHERE e.element_type_id = r.element_type_id
         AND a.effective_date BETWEEN e.effective_start_date AND e.effective_end_date) IN (29, 33))
SELECT payroll_id, CAST(month AS DATE) AS month, CAST(coalesce(sum(fringe), 0) AS DECIMAL(19,2)) AS fringe_charged,
       CAST(coalesce(sum(cost), 0) AS DECIMAL(19,2)) AS employer_cost,
       CAST(coalesce(sum(fringe), 0) - coalesce(sum(cost), 0) AS DECIMAL(19,2)) AS gap FROM both_sides GROUP BY 1, 2
"""


@query
def year_end_accruals(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Pay earned by June 30 but posted in a later fiscal year, with its fringe, per funding account."""
    def fiscal_year(date: str) -> Column:
        return F.year(F.add_months(date, 6))

    late = fringe_lines(t).filter(fiscal_year("header_effective_date") > fiscal_year("distribution_date"))
    return late.groupBy(fiscal_year("distribution_date").alias("fiscal_year"), "account").agg(
        F.sum("amount").cast(AMOUNT).alias("salary"), F.sum("fringe").cast(AMOUNT).alias("fringe"), F.count("*").alias("lines"))


YEAR_END_ACCRUALS_SQL = f"""
WITH lines AS ({_FRINGE_LINES_SQL}),
years AS (SELECT *, year(distribution_date) + CAST(month(distribution_date) > 6 AS INT) AS earned,
                 year(header_effective_date) + CAST(month(header_effective_date) > 6 AS INT) AS posted FROM lines)
SELECT CAST(earned AS INT) AS fiscal_year, coalesce(nullif(gl_account, ''), substr(nullif(segment1, ''), 1, 7)) AS account,
       CAST(sum(amount) AS DECIMAL(19,2)) AS salary, CAST(sum({_FRINGE_SQL}) AS DECIMAL(19,2)) AS fringe, count(*) AS lines
FROM years WHERE posted > earned GROUP BY 1, 2
"""


@query
def pay_without_active_assignment(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Completed pay runs whose assignment was active on no day of the month earned, and why."""
    runs = t.pay_actions.filter(F.col("action_type").isin("R", "Q") & (F.col("action_status") == "C") & (F.col("net_balance") != 0)).select(
        "assignment_action_id", "assignment_id", "payroll_id", month_start(F.coalesce("date_earned", "effective_date")).alias("month"),
        F.col("net_balance").cast(AMOUNT).alias("net"))
    history = versions(t.assignments, "assignment_id", "history", F.coalesce(F.col("active_flag") == "Y", F.lit(False)).alias("active"))
    month, last = F.col("month"), F.last_day("month")

    def touches(v: Column) -> Column:
        return (v["start"] <= last) & (v["end"] >= month)

    paid = runs.join(history, "assignment_id", "left").filter(
        ~F.coalesce(F.exists("history", lambda v: v["active"] & touches(v)), F.lit(False)))
    cause = (F.when(F.col("history").isNull(), "unknown").when(F.exists("history", touches), "inactive")
             .when(F.forall("history", lambda v: v["end"] < month), "ended")
             .when(F.forall("history", lambda v: v["start"] > last), "not started").otherwise("gap"))
    ended = F.filter("history", lambda v: v["active"] & (v["end"] < month))
    return paid.select("assignment_action_id", "assignment_id", "payroll_id", "month", "net", cause.alias("cause"),
                       F.array_max(F.transform(ended, lambda v: v["end"])).alias("last_active"))


PAY_WITHOUT_ACTIVE_ASSIGNMENT_SQL = """
WITH runs AS (
  SELECT *, CAST(date_trunc('month', coalesce(date_earned, effective_date)) AS DATE) AS month FROM pay_actions
  WHERE action_type IN ('R', 'Q') AND action_status = 'C' AND net_balance <> 0),
found AS (
  SELECT r.assignment_action_id, r.assignment_id, r.payroll_id, r.month, r.net_balance, count(a.assignment_id) AS n,
         count(*) FILTER (a.effective_end_date < r.month) AS before, count(*) FILTER (a.effective_start_date > last_day(r.month)) AS after,
         count(*) FILTER (a.active_flag = 'Y' AND a.effective_end_date >= r.month AND a.effective_start_date <= last_day(r.month)) AS active,
         max(a.effective_end_date) FILTER (a.active_flag = 'Y' AND a.effective_end_date < r.month) AS last_active
  FROM runs r LEFT JOIN assignments a ON a.assignment_id = r.assignment_id GROUP BY ALL)
SELECT assignment_action_id, assignment_id, payroll_id, month, CAST(net_balance AS DECIMAL(19,2)) AS net,
       CASE WHEN n = 0 THEN 'unknown' WHEN before + after < n THEN 'inactive' WHEN before = n THEN 'ended'
            WHEN after = n THEN 'not started' ELSE 'gap' END AS cause, last_active
FROM found WHERE active = 0
"""
