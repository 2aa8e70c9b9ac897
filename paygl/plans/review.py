"""Reviews around a journal run: what would stop it, what it misses, and what changed since the last one.

Dated tables are gathered into one row per key with all its versions before a
large table meets them, so overlapping versions never repeat a line and each
large table is joined once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygl.functions.columns import (
    AMOUNT,
    blank_to_null,
    credit_positive,
    distribution_sign,
    month_start,
    prefix,
    rate,
    round_money,
)
from paygl.operators.temporal import END, START, covers, snapshot
from paygl.params import (
    CASH_PAYMENT_ACCOUNT,
    CASH_PAYMENT_REROUTE,
    CLEARING_SETTINGS,
    EMPLOYEE_DEDUCTION_CLASSES,
    PERFORMANCE_PAY_ELEMENT,
    RunParameters,
)
from paygl.plans.common import in_period, query
from paygl.sources.tables import PayrollTables

MEDICARE_ELEMENT = "Medicare EE"
ASSESSMENT_RATE_CODE = 66
PAY_RUN_TYPES = ("R", "Q", "V")


def versions(dim: DataFrame, key: str, name: str, *columns: Column) -> DataFrame:
    """One row per key with its distinct versions, each a struct of start, end and the given columns."""
    return dim.groupBy(key).agg(F.collect_set(F.struct(F.col(START).alias("start"), F.col(END).alias("end"), *columns)).alias(name))


def any_version(name: str, date: str, also=lambda v: F.lit(True)) -> Column:
    """Whether a version covers the date and meets a condition; never NULL, and a missing bound is open."""
    day = F.col(date)
    return F.coalesce(F.exists(name, lambda v: covers(day, F.coalesce(v["start"], day), F.coalesce(v["end"], day)) & also(v)),
                      F.lit(False))


def completed_runs(t: PayrollTables) -> DataFrame:
    return t.pay_actions.filter(F.col("action_type").isin(*PAY_RUN_TYPES) & (F.col("action_status") == "C"))


@query
def funding_account_labor_cost(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Salary, the fringe on it and the assignments paid, per funding account and month of all periods.

    Lines whose allocation is missing or whose fringe rate can't be read add no
    fringe and are counted in unrated_lines.
    """
    partial = (F.col("partial_fringe") == "Y") & blank_to_null("segment8").isNotNull()
    allocations = t.cost_allocations.select(
        "cost_allocation_keyflex_id", "segment8", prefix("segment1", 7).alias("own_account"),
        rate("segment4").alias("full_rate"), rate("segment6").alias("partial_rate"))
    lines = t.distribution_lines.filter(F.col("reversal_entry_flag").isNull() & (F.col("adjustment") == "N")).select(
        "cost_allocation_keyflex_id", "gl_account", "partial_fringe", "assignment_id",
        month_start("header_effective_date").alias("month"),
        distribution_sign("distribution_amount", "dr_cr_flag").alias("amount"))
    fringe = round_money(F.col("amount") * F.col("rate") / 100)
    # Summed per assignment first, so that a large account is counted without a set of all its assignments.
    per_assignment = lines.join(allocations, "cost_allocation_keyflex_id", "left").select(
        F.coalesce(blank_to_null("gl_account"), "own_account").alias("account"), "month", "assignment_id", "amount",
        F.when(partial, F.col("partial_rate")).otherwise(F.col("full_rate")).alias("rate")).groupBy(
        "account", "month", "assignment_id").agg(
        F.sum("amount").alias("salary"), F.sum(fringe).alias("fringe"),
        F.count(F.when(F.col("rate").isNull(), 1)).alias("unrated_lines"))
    return per_assignment.groupBy("account", "month").agg(
        F.sum("salary").cast(AMOUNT).alias("salary"), F.coalesce(F.sum("fringe"), F.lit(0)).cast(AMOUNT).alias("fringe"),
        F.sum("unrated_lines").alias("unrated_lines"), F.count("assignment_id").alias("assignments"))


FUNDING_ACCOUNT_LABOR_COST_SQL = """
WITH lines AS (
  SELECT coalesce(nullif(d.gl_account, ''), substr(nullif(k.segment1, ''), 1, 7)) AS account,
         CAST(date_trunc('month', d.header_effective_date) AS DATE) AS month, d.assignment_id,
         CASE WHEN d.dr_cr_flag = 'D' THEN d.distribution_amount ELSE -d.distribution_amount END AS amount,
         k.cost_allocation_keyflex_id IS NOT NULL AS allocated,
         trim(CASE WHEN d.partial_fringe = 'Y' AND k.segment8 <> '' THEN k.segment6 ELSE k.segment4 END) AS rate_text
  FROM distribution_lines d LEFT JOIN cost_allocations k USING (cost_allocation_keyflex_id)
  WHERE d.reversal_entry_flag IS NULL AND d.adjustment = 'N'),
rated AS (
  SELECT *, CASE WHEN NOT allocated THEN NULL WHEN coalesce(rate_text, '') = '' THEN 0
                 ELSE TRY_CAST(rate_text AS DECIMAL(7,4)) END AS rate FROM lines)
SELECT account, month, CAST(sum(amount) AS DECIMAL(19,2)) AS salary,
       CAST(coalesce(sum(round(CAST(amount * rate AS DECIMAL(28,6)) * CAST(0.01 AS DECIMAL(3,2)), 2)), 0) AS DECIMAL(19,2)) AS fringe,
       CAST(count(*) FILTER (WHERE rate IS NULL) AS BIGINT) AS unrated_lines, count(DISTINCT assignment_id) AS assignments
FROM rated GROUP BY 1, 2
"""


def deduction_accounts(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Distinct ledger accounts that the period's costed employee deductions post to."""
    actions = t.pay_actions.filter(
        (F.col("action_type") == "C") & (F.col("action_status") == "C") & (F.col("payroll_id") == p.payroll)
        & in_period(F.col("effective_date"), p)).select("assignment_action_id", "effective_date")
    deducted = F.col("classification_id").isin(*EMPLOYEE_DEDUCTION_CLASSES) | (
        (F.col("classification_id") == 35) & F.col("element_name").startswith("Adjust"))
    elements = versions(t.elements.filter(deducted), "element_type_id", "deducted")
    used = (t.costs.filter(F.col("balance_or_cost") == "C")
            .select("assignment_action_id", "run_result_id", "cost_allocation_keyflex_id")
            .join(actions, "assignment_action_id")
            .join(t.run_results.select("run_result_id", "element_type_id"), "run_result_id")
            .join(elements, "element_type_id").filter(any_version("deducted", "effective_date"))
            .select("cost_allocation_keyflex_id").distinct())
    account = prefix("segment1", 7)
    return used.join(t.cost_allocations, "cost_allocation_keyflex_id").select(
        F.when(account == CASH_PAYMENT_ACCOUNT, CASH_PAYMENT_REROUTE).otherwise(account).alias("subject")).distinct()


@query
def journal_preflight(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Lookups of a coming run that don't find exactly one row: settings, payroll name and ledger accounts."""
    settings = snapshot(t.settings, p.end_date)
    names = t.spark.range(1).select(F.explode(F.array(*map(F.lit, CLEARING_SETTINGS.values()))).alias("subject"))
    found = settings.groupBy(F.col("global_name").alias("subject")).agg(F.count("*").alias("matches"))
    payroll = snapshot(t.payrolls, p.end_date).filter(F.col("payroll_id") == p.payroll).agg(F.count("*").alias("matches"))
    earnings = settings.filter(F.col("global_name") == CLEARING_SETTINGS["earnings"]).select(
        prefix("global_value", 7).alias("subject"))
    active = t.gl_accounts.filter(F.col("inactive_flag") == "N").groupBy(F.col("account_nbr").alias("subject")).agg(
        F.count("*").alias("matches"))

    def described(check: str, rows: DataFrame, subject: Column = F.col("subject")) -> DataFrame:
        return rows.select(F.lit(check).alias("check"), subject.alias("subject"),
                           F.coalesce("matches", F.lit(0)).cast("long").alias("matches"))

    checks = (described("setting", names.join(found, "subject", "left"))
              .union(described("payroll", payroll, F.lit(str(p.payroll))))
              .union(described("ledger", earnings.union(deduction_accounts(t, p)).distinct().join(active, "subject", "left"))))
    return checks.filter(F.col("matches") != 1)


JOURNAL_PREFLIGHT_SQL = """
WITH names(subject) AS (VALUES ('KFS_EARNINGS_ACCOUNT'), ('KFS_SURCHARGE_ACCOUNT'), ('KFS_FRINGE_ACCOUNT'),
                               ('KFS_CPP_ACCOUNT'), ('KFS_912_ACCOUNT'), ('KFS_912_HOLD_ACCOUNT')),
accounts AS (
  SELECT substr(nullif(global_value, ''), 1, 7) AS subject FROM settings
  WHERE global_name = 'KFS_EARNINGS_ACCOUNT' AND $end_date BETWEEN effective_start_date AND effective_end_date
  UNION
  SELECT CASE WHEN substr(k.segment1, 1, 7) = '2463000' THEN '2462010' ELSE substr(nullif(k.segment1, ''), 1, 7) END
  FROM costs c JOIN pay_actions a USING (assignment_action_id) JOIN run_results r ON r.run_result_id = c.run_result_id
  JOIN cost_allocations k USING (cost_allocation_keyflex_id)
  WHERE c.balance_or_cost = 'C' AND a.action_type = 'C' AND a.action_status = 'C' AND a.payroll_id = $payroll
    AND a.effective_date BETWEEN $start_date AND $end_date
    AND EXISTS (SELECT 1 FROM elements e WHERE e.element_type_id = r.element_type_id
                AND a.effective_date BETWEEN e.effective_start_date AND e.effective_end_date
                AND (e.classification_id IN (28, 30, 31, 32, 36)
                     OR e.classification_id = 35 AND e.element_name LIKE 'Adjust%'))),
checks AS (
  SELECT 'setting' AS "check", subject, (SELECT count(*) FROM settings s WHERE s.global_name = subject
         AND $end_date BETWEEN effective_start_date AND effective_end_date) AS matches FROM names
  UNION ALL
  SELECT 'payroll', '$payroll', count(*) FROM payrolls
  WHERE payroll_id = $payroll AND $end_date BETWEEN effective_start_date AND effective_end_date
  UNION ALL
  SELECT 'ledger', subject, (SELECT count(*) FROM gl_accounts g WHERE g.account_nbr = subject AND g.inactive_flag = 'N')
  FROM accounts)
SELECT * FROM checks WHERE matches <> 1
"""


@query
def never_posted_earnings(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Distributed earnings of all periods that no journal run can post, with a flag for each cause."""
    lines = t.distribution_lines.filter(F.col("reversal_entry_flag").isNull() & ~F.col("adjustment").eqNullSafe("Y")).select(
        "pre_gen_dist_line_id", "assignment_id", "element_type_id", "distribution_date", "header_effective_date",
        "payroll_run_type", "adjustment", "cost_allocation_keyflex_id",
        distribution_sign("distribution_amount", "dr_cr_flag").cast(AMOUNT).alias("amount"))
    allocations = t.cost_allocations.select("cost_allocation_keyflex_id").distinct().withColumn("allocated", F.lit(True))
    people = versions(t.assignments, "assignment_id", "people", F.col("payroll_id").isNotNull().alias("on_payroll"))
    flags = {
        "unmarked": ~F.col("adjustment").eqNullSafe("N"),
        "no_run": ~F.coalesce(F.col("payroll_run_type").isin(*PAY_RUN_TYPES), F.lit(False)) | F.col("header_effective_date").isNull(),
        "no_element": ~any_version("named", "distribution_date"),
        "no_assignment": ~any_version("people", "distribution_date", lambda v: v["on_payroll"]),
        "no_person": ~any_version("people", "header_effective_date"),
        "no_allocation": F.col("allocated").isNull(),
    }
    checked = (lines.join(versions(t.elements, "element_type_id", "named"), "element_type_id", "left")
               .join(people, "assignment_id", "left").join(allocations, "cost_allocation_keyflex_id", "left"))
    return checked.select("pre_gen_dist_line_id", "assignment_id", "element_type_id", "header_effective_date", "amount",
                          *(c.alias(n) for n, c in flags.items())).filter(" OR ".join(flags))


NEVER_POSTED_EARNINGS_SQL = """
SELECT * FROM (
  SELECT pre_gen_dist_line_id, assignment_id, element_type_id, header_effective_date,
         CAST(CASE WHEN dr_cr_flag = 'D' THEN distribution_amount ELSE -distribution_amount END AS DECIMAL(19,2)) AS amount,
         adjustment IS DISTINCT FROM 'N' AS unmarked,
         coalesce(payroll_run_type NOT IN ('R', 'Q', 'V'), TRUE) OR header_effective_date IS NULL AS no_run,
         NOT EXISTS (SELECT 1 FROM elements e WHERE e.element_type_id = d.element_type_id
                     AND d.distribution_date BETWEEN e.effective_start_date AND e.effective_end_date) AS no_element,
         NOT EXISTS (SELECT 1 FROM assignments s WHERE s.assignment_id = d.assignment_id AND s.payroll_id IS NOT NULL
                     AND d.distribution_date BETWEEN s.effective_start_date AND s.effective_end_date) AS no_assignment,
         NOT EXISTS (SELECT 1 FROM assignments s WHERE s.assignment_id = d.assignment_id
                     AND d.header_effective_date BETWEEN s.effective_start_date AND s.effective_end_date) AS no_person,
         NOT EXISTS (SELECT 1 FROM cost_allocations k
                     WHERE k.cost_allocation_keyflex_id = d.cost_allocation_keyflex_id) AS no_allocation
  FROM distribution_lines d WHERE reversal_entry_flag IS NULL AND adjustment IS DISTINCT FROM 'Y')
WHERE unmarked OR no_run OR no_element OR no_assignment OR no_person OR no_allocation
"""


@query
def uncosted_run_actions(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Completed pay runs that no completed costing locks: net pay is posted, deductions never are."""
    costings = (t.pay_actions.filter(F.col("action_type") == "C")
                .select(F.explode("locked_action_ids").alias("assignment_action_id"), "action_status")
                .groupBy("assignment_action_id").agg(F.min("action_status").alias("costing_status"),
                                                     F.max(F.col("action_status") == "C").alias("costed")))
    return (completed_runs(t).join(costings, "assignment_action_id", "left").filter(~F.coalesce("costed", F.lit(False)))
            .select("assignment_action_id", "assignment_id", "payroll_id", "action_type", "effective_date", "costing_status",
                    F.coalesce("net_balance", F.lit(0)).cast(AMOUNT).alias("net")))


UNCOSTED_RUN_ACTIONS_SQL = """
WITH locks AS (SELECT unnest(locked_action_ids) AS id, action_status FROM pay_actions WHERE action_type = 'C')
SELECT assignment_action_id, assignment_id, payroll_id, action_type, effective_date,
       (SELECT min(action_status) FROM locks WHERE id = assignment_action_id) AS costing_status,
       CAST(coalesce(net_balance, 0) AS DECIMAL(19,2)) AS net
FROM pay_actions a WHERE action_type IN ('R', 'Q', 'V') AND action_status = 'C'
  AND NOT EXISTS (SELECT 1 FROM locks WHERE id = a.assignment_action_id AND action_status = 'C')
"""


@query
def medicare_withholding_audit(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Completed pay runs that withheld Medicare tax though exempt, or withheld none though not exempt."""
    runs = completed_runs(t).select("assignment_action_id", "assignment_id", "effective_date")
    rules = versions(t.tax_rules, "assignment_id", "rules", (F.col("medicare_tax_exempt") == "Y").alias("exempt"))
    medicare = versions(t.elements.filter(F.col("element_name") == MEDICARE_ELEMENT), "element_type_id", "medicare")
    results = (t.run_results.select("run_result_id", "assignment_action_id", "element_type_id").join(medicare, "element_type_id")
               .join(runs, "assignment_action_id").filter(any_version("medicare", "effective_date"))
               .select("run_result_id", "assignment_action_id"))
    taxes = (t.costs.filter(F.col("balance_or_cost") == "C").select("run_result_id", "debit_or_credit", "costed_value")
             .join(results, "run_result_id").groupBy("assignment_action_id")
             .agg(F.sum(credit_positive("costed_value", "debit_or_credit")).alias("tax")))
    audited = runs.join(rules, "assignment_id").filter(any_version("rules", "effective_date")).join(
        taxes, "assignment_action_id", "left").select(
        "assignment_action_id", "assignment_id", "effective_date",
        any_version("rules", "effective_date", lambda v: v["exempt"]).alias("exempt"),
        F.coalesce("tax", F.lit(0)).cast(AMOUNT).alias("medicare_tax"))
    return audited.filter(F.col("exempt") == (F.col("medicare_tax") != 0))


MEDICARE_WITHHOLDING_AUDIT_SQL = """
WITH runs AS (
  SELECT a.assignment_action_id, a.assignment_id, a.effective_date, bool_or(x.medicare_tax_exempt = 'Y') AS exempt
  FROM pay_actions a JOIN tax_rules x ON x.assignment_id = a.assignment_id
   AND a.effective_date BETWEEN x.effective_start_date AND x.effective_end_date
  WHERE a.action_type IN ('R', 'Q', 'V') AND a.action_status = 'C' GROUP BY 1, 2, 3),
taxes AS (
  SELECT a.assignment_action_id, sum(CASE WHEN c.debit_or_credit = 'D' THEN -c.costed_value ELSE c.costed_value END) AS tax
  FROM runs a JOIN run_results r USING (assignment_action_id) JOIN costs c ON c.run_result_id = r.run_result_id
  WHERE c.balance_or_cost = 'C' AND EXISTS (
    SELECT 1 FROM elements e WHERE e.element_type_id = r.element_type_id AND e.element_name = 'Medicare EE'
      AND a.effective_date BETWEEN e.effective_start_date AND e.effective_end_date)
  GROUP BY 1)
SELECT assignment_action_id, assignment_id, effective_date, exempt, CAST(coalesce(tax, 0) AS DECIMAL(19,2)) AS medicare_tax
FROM runs LEFT JOIN taxes USING (assignment_action_id) WHERE exempt = (coalesce(tax, 0) <> 0)
"""


@query
def net_pay_month_changes(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Each assignment's net pay against the month before, with months in which pay starts or stops."""
    months = completed_runs(t).groupBy("assignment_id", month_start("effective_date").alias("month")).agg(
        F.sum(F.coalesce("net_balance", F.lit(0))).cast(AMOUNT).alias("amount"))
    # Each month's pay counts twice: as its own and as the one before the next month.
    seen = months.select("assignment_id", F.explode(F.array(
        F.struct("month", F.col("amount").alias("net"), F.lit(None).cast(AMOUNT).alias("previous_net")),
        F.struct(F.add_months("month", 1).alias("month"), F.lit(None).cast(AMOUNT).alias("net"),
                 F.col("amount").alias("previous_net")))).alias("pay")).select("assignment_id", "pay.*")
    latest = completed_runs(t).select(F.max(month_start("effective_date")))
    paired = seen.filter(F.col("month") <= latest.scalar()).groupBy("assignment_id", "month").agg(
        F.max("net").alias("net"), F.max("previous_net").alias("previous_net"))
    return paired.select(
        "assignment_id", "month", "net", "previous_net",
        (F.coalesce("net", F.lit(0)) - F.coalesce("previous_net", F.lit(0))).cast(AMOUNT).alias("change"),
        F.when(F.col("previous_net").isNull(), "started").when(F.col("net").isNull(), "stopped").otherwise("continued").alias("state"))


NET_PAY_MONTH_CHANGES_SQL = """
WITH m AS (
  SELECT assignment_id, CAST(date_trunc('month', effective_date) AS DATE) AS month, sum(coalesce(net_balance, 0)) AS net
  FROM pay_actions WHERE action_type IN ('R', 'Q', 'V') AND action_status = 'C' GROUP BY 1, 2),
keys AS (SELECT assignment_id, month FROM m UNION SELECT assignment_id, CAST(month + INTERVAL 1 MONTH AS DATE) FROM m)
SELECT k.assignment_id, k.month, CAST(m.net AS DECIMAL(19,2)) AS net, CAST(b.net AS DECIMAL(19,2)) AS previous_net,
       CAST(coalesce(m.net, 0) - coalesce(b.net, 0) AS DECIMAL(19,2)) AS change,
       CASE WHEN b.month IS NULL THEN 'started' WHEN m.month IS NULL THEN 'stopped' ELSE 'continued' END AS state
FROM keys k LEFT JOIN m ON m.assignment_id = k.assignment_id AND m.month = k.month
LEFT JOIN m b ON b.assignment_id = k.assignment_id AND b.month = k.month - INTERVAL 1 MONTH
WHERE k.month <= (SELECT max(month) FROM m)
"""


@query
def clearing_accounts_by_period(t: PayrollTables, p: RunParameters) -> DataFrame:
    """The clearing accounts in force at the end of every pay period; the latest start wins."""
    value = {n: F.max_by("global_value", F.when(F.col("global_name") == setting, F.col(START)))
             for n, setting in CLEARING_SETTINGS.items()}
    ends = t.pay_periods.select("end_date").distinct().withColumn(
        "global_name", F.explode(F.array(*map(F.lit, CLEARING_SETTINGS.values()))))
    in_force = ends.join(t.settings, "global_name").filter(covers(F.col("end_date"), F.col(START), F.col(END))).groupBy(
        "end_date").agg(*(c.alias(n) for n, c in value.items()))
    parts = [blank_to_null(F.substring(n, at, size)).alias(f"{n}_{part}")
             for n in value for part, at, size in (("account", 1, 7), ("object", 8, 4))]
    return t.pay_periods.join(in_force, "end_date", "left").select("payroll_id", "start_date", "end_date", *parts)


CLEARING_ACCOUNTS_BY_PERIOD_SQL = """
WITH v AS (
  SELECT d.end_date, s.global_name, s.global_value FROM (SELECT DISTINCT end_date FROM pay_periods) d
  JOIN settings s ON d.end_date BETWEEN s.effective_start_date AND s.effective_end_date
  QUALIFY row_number() OVER (PARTITION BY d.end_date, s.global_name ORDER BY s.effective_start_date DESC) = 1),
w AS (
  SELECT end_date, max(global_value) FILTER (WHERE global_name = 'KFS_EARNINGS_ACCOUNT') AS e,
         max(global_value) FILTER (WHERE global_name = 'KFS_SURCHARGE_ACCOUNT') AS s,
         max(global_value) FILTER (WHERE global_name = 'KFS_FRINGE_ACCOUNT') AS f,
         max(global_value) FILTER (WHERE global_name = 'KFS_CPP_ACCOUNT') AS c,
         max(global_value) FILTER (WHERE global_name = 'KFS_912_ACCOUNT') AS n,
         max(global_value) FILTER (WHERE global_name = 'KFS_912_HOLD_ACCOUNT') AS h FROM v GROUP BY 1)
SELECT payroll_id, start_date, p.end_date,
       nullif(substr(e, 1, 7), '') AS earnings_account, nullif(substr(e, 8, 4), '') AS earnings_object,
       nullif(substr(s, 1, 7), '') AS surcharge_account, nullif(substr(s, 8, 4), '') AS surcharge_object,
       nullif(substr(f, 1, 7), '') AS fringe_account, nullif(substr(f, 8, 4), '') AS fringe_object,
       nullif(substr(c, 1, 7), '') AS cpp_account, nullif(substr(c, 8, 4), '') AS cpp_object,
       nullif(substr(n, 1, 7), '') AS nine_twelve_account, nullif(substr(n, 8, 4), '') AS nine_twelve_object,
       nullif(substr(h, 1, 7), '') AS nine_twelve_hold_account, nullif(substr(h, 8, 4), '') AS nine_twelve_hold_object
FROM pay_periods p LEFT JOIN w ON w.end_date = p.end_date
"""


@query
def leave_pay_periods(t: PayrollTables, p: RunParameters) -> DataFrame:
    """The pay period of each research-leave date, and how many periods hold it: none or several stop the reallocation."""
    at = F.array_position("input_names", F.lit("Date")).cast("int")
    text = F.try_element_at("input_values", at)
    date = F.when(text.rlike(r"\A\d{4}/\d\d/\d\d \d\d:\d\d:\d\d\z"), F.replace(text, F.lit("/"), F.lit("-"))).try_cast(
        "timestamp_ntz").cast("date")
    leaves = t.run_results.filter(F.array_contains("input_names", "Date")).select(
        "run_result_id", "assignment_action_id", date.alias("leave_date")).join(
        t.pay_actions.select("assignment_action_id", "payroll_id"), "assignment_action_id")
    # Each date of a payroll looks its period up once, however many entries it has.
    periods = leaves.select("payroll_id", "leave_date").distinct().join(t.pay_periods, "payroll_id").filter(
        covers(F.col("leave_date"), F.col("start_date"), F.col("end_date"))).groupBy("payroll_id", "leave_date").agg(
        F.count("*").alias("found"), F.min("start_date").alias("start"), F.min("end_date").alias("end"))
    single = F.col("found") == 1
    return leaves.join(periods, ["payroll_id", "leave_date"], "left").select(
        "run_result_id", "payroll_id", "leave_date", F.coalesce("found", F.lit(0)).cast("long").alias("matches"),
        F.when(single, F.col("start")).alias("period_start"), F.when(single, F.col("end")).alias("period_end"))


LEAVE_PAY_PERIODS_SQL = """
WITH texts AS (
  SELECT r.run_result_id, a.payroll_id, r.input_values[list_position(r.input_names, 'Date')] AS text
  FROM run_results r JOIN pay_actions a USING (assignment_action_id) WHERE list_contains(r.input_names, 'Date')),
dates AS (
  SELECT run_result_id, payroll_id,
         CASE WHEN regexp_full_match(text, '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN CAST(try_strptime(text, '%Y/%m/%d %H:%M:%S') AS DATE) END AS leave_date FROM texts)
SELECT d.run_result_id, d.payroll_id, d.leave_date, count(p.start_date) AS matches,
       CASE WHEN count(p.start_date) = 1 THEN min(p.start_date) END AS period_start,
       CASE WHEN count(p.start_date) = 1 THEN min(p.end_date) END AS period_end
FROM dates d LEFT JOIN pay_periods p ON p.payroll_id = d.payroll_id AND d.leave_date BETWEEN p.start_date AND p.end_date
GROUP BY 1, 2, 3
"""


@query
def performance_pay_assessments(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Performance-pay earnings, and whether an assessment rate moves their credit to CPP clearing."""
    elements = versions(t.elements.filter(F.col("element_name") == PERFORMANCE_PAY_ELEMENT), "element_type_id", "performance")
    rates = versions(t.assessment_rates.filter((F.col("rate_code") == ASSESSMENT_RATE_CODE) & (F.col("rate") != 0)),
                     "assignment_id", "rates")
    return (t.distribution_lines.filter(F.col("reversal_entry_flag").isNull() & (F.col("adjustment") == "N"))
            .join(elements, "element_type_id").filter(any_version("performance", "distribution_date"))
            .join(rates, "assignment_id", "left")
            .select("pre_gen_dist_line_id", "assignment_id", "distribution_date",
                    distribution_sign("distribution_amount", "dr_cr_flag").cast(AMOUNT).alias("amount"),
                    any_version("rates", "distribution_date").alias("assessed")))


PERFORMANCE_PAY_ASSESSMENTS_SQL = """
SELECT pre_gen_dist_line_id, assignment_id, distribution_date,
       CAST(CASE WHEN dr_cr_flag = 'D' THEN distribution_amount ELSE -distribution_amount END AS DECIMAL(19,2)) AS amount,
       EXISTS (SELECT 1 FROM assessment_rates r WHERE r.assignment_id = d.assignment_id AND r.rate_code = 66 AND r.rate <> 0
               AND coalesce(r.effective_start_date <= d.distribution_date, TRUE)
               AND coalesce(r.effective_end_date >= d.distribution_date, TRUE)) AS assessed
FROM distribution_lines d WHERE reversal_entry_flag IS NULL AND adjustment = 'N'
  AND EXISTS (SELECT 1 FROM elements e WHERE e.element_type_id = d.element_type_id AND e.element_name = 'Performance Pay Norecover'
              AND d.distribution_date BETWEEN e.effective_start_date AND e.effective_end_date)
"""
