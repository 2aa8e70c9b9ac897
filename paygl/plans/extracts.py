"""Payroll extracts: the period's earnings, deductions, employer liabilities and net-pay terms.

Each extract is the set of rows one posting rule turns into journal lines.
They share one shape of work: filter the period's actions (a small, selective
side), join the costs that belong to them, attach the element and assignment
versions in force on the action's date, and pre-aggregate by ledger address
before anything else happens.  Grouped sums use partial aggregation, so a
ledger address that carries a large share of the costs (the suspense
allocation, for example) collapses to one row per task before the shuffle.

Sign conventions (see :mod:`paygl.functions.columns`): deductions are
credit-positive ('D' negated), employer costs and non-payroll payments are
debit-positive ('C' negated) and distribution lines are positive only when
flagged 'D'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygl.functions.columns import (
    AMOUNT,
    RATE,
    credit_positive,
    debit_positive,
    distribution_sign,
    prefix,
)
from paygl.operators.matching import in_set, link_criteria_match
from paygl.operators.temporal import covers
from paygl.params import (
    EMPLOYEE_DEDUCTION_CLASSES,
    EMPLOYER_CLASSES,
    EMPLOYER_OFFSET_ACCOUNT,
    EMPLOYER_OFFSET_OBJECT,
    NONPAYROLL_CLASS,
    PREPAID_OBJECT,
    TAX_ARREARS_SET,
    RunParameters,
)
from paygl.plans.common import (
    DEDUCTION_KEYS,
    assignments_prefixed,
    element_columns,
    elements_prefixed,
    in_end_month,
    in_period,
    period_base,
    query,
    run_type_matches,
)
from paygl.plans.lookups import link_match_sql
from paygl.sources.tables import PayrollTables

NONPAYROLL_ADJUST_PREFIX = "Adjust"
DEFERRED_DEDUCTION_CLASSES = EMPLOYEE_DEDUCTION_CLASSES + (NONPAYROLL_CLASS,)


def _sum_by(rows: DataFrame, keys, amount: Column, **extra: Column) -> DataFrame:
    """Sum a signed amount by keys (NULL keys form their own group) as decimal(19,2)."""
    out = rows.groupBy(*keys).agg(F.sum(amount).cast(AMOUNT).alias("amount"))
    return out.withColumns(extra) if extra else out


def _allocation_address(t: PayrollTables, pfx: str) -> DataFrame:
    return t.cost_allocations.select(
        F.col("cost_allocation_keyflex_id").alias(pfx + "keyflex"),
        prefix("segment1", 7).alias(pfx + "account"),
        prefix("segment13", 5).alias(pfx + "sub_account"),
        prefix("segment2", 4).alias(pfx + "object"))


def _ee_or_adjust(cls: Column, name: Column) -> Column:
    return cls.isin(*EMPLOYEE_DEDUCTION_CLASSES) | (
        (cls == NONPAYROLL_CLASS) & name.startswith(NONPAYROLL_ADJUST_PREFIX))


def _costing(p: RunParameters, run_type: bool = True, payroll: bool = True) -> Column:
    """Costing actions of the run (optionally of its run type and payroll)."""
    cond = F.col("action_type") == "C"
    if run_type:
        cond = cond & run_type_matches(F.col("run_type"), p)
    if payroll:
        cond = cond & (F.col("action_payroll_id") == p.payroll)
    return cond


def _returned(p: RunParameters) -> Column:
    """Employee deductions that a balance adjustment returned (regular runs only)."""
    return (F.lit(p.is_regular) & _costing(p, run_type=False) & F.col("has_allocation")
            & F.col("adjusted") & F.col("classification_id").isin(*EMPLOYEE_DEDUCTION_CLASSES))


def _any_class(p: RunParameters) -> Column:
    """Costing rows of the run type, plus balance adjustments on regular runs, on the payroll."""
    adjustment = (F.col("action_type") == "B") & F.lit(p.is_regular) & (F.col("action_payroll_id") == p.payroll)
    return F.col("has_allocation") & (_costing(p) | adjustment)


EMPLOYER_KEYS = ("element_name", "attribute6", "dr_account", "dr_sub_account", "dr_object",
                 "cr_account", "cr_sub_account", "cr_object")
RETURNED_KEYS = ("a_assignment_id", "a_assignment_number", "a_full_name", "element_name", "account", "object")
PAYMENT_KEYS = ("cost_id", "a_assignment_id", "a_assignment_number", "a_full_name", "element_name", "job_class", "a_payroll_id",
                "a_people_group_id", "a_ass_attribute7", "cost_allocation_keyflex_id", "effective_date", "repeat")

#: What the journal takes from the period's costed rows: which rows, and the columns that tell its postings apart.
BRANCHES = {
    "regular": (lambda p: _costing(p) & F.col("has_allocation") & ~F.col("adjusted")
                & _ee_or_adjust(F.col("classification_id"), F.col("element_name")), DEDUCTION_KEYS),
    "adjusted": (_returned, DEDUCTION_KEYS),
    "arrears": (lambda p: _any_class(p) & in_set(F.col("element_set_names"), TAX_ARREARS_SET), DEDUCTION_KEYS),
    "third_party": (lambda p: _any_class(p) & (F.col("third_party_pay_only_flag") == "Y"), DEDUCTION_KEYS),
    "cash": (_returned, RETURNED_KEYS),
    "employer": (lambda p: _costing(p) & F.col("classification_id").isin(*EMPLOYER_CLASSES), EMPLOYER_KEYS),
    "nonpayroll": (lambda p: _costing(p, payroll=False) & F.col("has_allocation") & (F.col("classification_id") == NONPAYROLL_CLASS)
                   & ~F.col("element_name").startswith(NONPAYROLL_ADJUST_PREFIX) & (F.col("a_payroll_id") == p.payroll), PAYMENT_KEYS),
}
DEBIT_POSITIVE = ("employer", "nonpayroll")


def branch_rows(t: PayrollTables, p: RunParameters, branch: str) -> DataFrame:
    """The costed rows of a branch with their signed amount; the run's written sums of them, if there are any."""
    if (sums := t.memo.get(("branch_sums", p))) is not None:
        return sums.filter(F.col("branch") == branch).drop("branch")
    sign = debit_positive if branch in DEBIT_POSITIVE else credit_positive
    rows = period_base(t, p).filter(BRANCHES[branch][0](p)).withColumn("amount", sign("costed_value", "debit_or_credit"))
    return with_link_addresses(rows, t) if branch == "employer" else rows


def branch_sums(t: PayrollTables, p: RunParameters) -> DataFrame:
    """The period's costs summed once for every branch of the journal.

    A costed row is tagged with all branches that take it and repeated for
    each; columns that a branch doesn't tell its postings apart by are NULL, so
    its rows add up before the shuffle.  Non-payroll payments stay single rows.
    """
    tags = F.array_compact(F.array(*(F.when(rows(p), F.lit(name)) for name, (rows, _) in BRANCHES.items())))
    tagged = period_base(t, p).withColumn("branch", F.explode(tags)).withColumn("repeat", F.monotonically_increasing_id())
    branch = F.col("branch")
    tagged = with_link_addresses(tagged, t, branch == "employer")
    names = dict.fromkeys(c for _, keys in BRANCHES.values() for c in keys)
    keys = [F.when(branch.isin(*(b for b, (_, own) in BRANCHES.items() if c in own)), F.col(c)).alias(c) for c in names]
    amount = F.when(branch.isin(*DEBIT_POSITIVE), debit_positive("costed_value", "debit_or_credit")).otherwise(
        credit_positive("costed_value", "debit_or_credit"))
    return tagged.select("branch", *keys, amount.alias("amount")).groupBy("branch", *names).agg(
        F.sum("amount").cast(AMOUNT).alias("amount"))


@query
def regular_deductions(t: PayrollTables, p: RunParameters) -> DataFrame:
    """The period's employee deductions not returned through balance adjustments, by address."""
    return _sum_by(branch_rows(t, p, "regular"), DEDUCTION_KEYS, F.col("amount"), source=F.lit("Reg"))


def adjusted_deduction_rows(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Costed employee-deduction rows returned through a balance adjustment (regular runs only)."""
    return period_base(t, p).filter(_returned(p))


@query
def adjusted_deductions(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Employee deductions that balance adjustments returned, by address, for a regular run."""
    return _sum_by(branch_rows(t, p, "adjusted"), DEDUCTION_KEYS, F.col("amount"), source=F.lit("Reg"))


@query
def tax_arrears_deductions(t: PayrollTables, p: RunParameters) -> DataFrame:
    """The period's tax-arrears recoveries, any class, by element and ledger address."""
    return _sum_by(branch_rows(t, p, "arrears"), DEDUCTION_KEYS, F.col("amount"), source=F.lit("Reg"))


@query
def third_party_checks(t: PayrollTables, p: RunParameters) -> DataFrame:
    """The period's third-party-paid deductions (garnishments, levies) by element and address."""
    return _sum_by(branch_rows(t, p, "third_party"), DEDUCTION_KEYS, F.col("amount"))


def dated_double_deductions(t: PayrollTables, p: RunParameters, classes) -> DataFrame:
    """Prepaid deductions of the run's month, signed, with element and assignment versions.

    Rows effective in the end date's month subtract their value; rows
    batch-processed in it add it; a row can do both.  The two cases come
    from one ``explode`` of a two-element array, so the table is read once.
    Element and assignment versions are those covering the deduction's
    effective date, and the assignment must be on the run's payroll.
    """
    dd = t.double_deductions.filter(F.lit(p.is_regular))
    el = F.broadcast(elements_prefixed(t).filter(F.col("e_classification_id").isin(*classes)))
    rows = dd.join(el, on=[dd["base_element_id"] == el["e_element_type_id"],
                           covers(dd["element_effective_date"], el["e_effective_start_date"],
                                  el["e_effective_end_date"])])
    asg = assignments_prefixed(t).filter(F.col("a_payroll_id") == p.payroll)
    rows = rows.join(asg, on=[rows["assignment_id"] == asg["a_assignment_id"],
                              covers(rows["element_effective_date"],
                                     asg["a_effective_start_date"], asg["a_effective_end_date"])])
    signs = F.array(F.when(in_end_month(F.col("element_effective_date"), p), F.lit(-1)),
                    F.when(in_end_month(F.col("batch_process_date"), p), F.lit(1)))
    rows = rows.select("*", F.explode(signs).alias("sign")).filter(F.col("sign").isNotNull())
    return element_columns(rows).withColumn(
        "signed_value", (F.col("element_entry_value") * F.col("sign")).cast(AMOUNT))


def with_matching_links(rows: DataFrame, t: PayrollTables, date: str) -> DataFrame:
    """Pair rows with every element-link version matching on ``date`` (prefixed ``l_``).

    The join is an equality on the element with the date and wildcard tests
    as residual predicates; the links table is a fixed-size rule table and
    is broadcast.
    """
    links = t.element_links
    lk = F.broadcast(links.select(*[F.col(c).alias("l_" + c) for c in links.columns]))
    return rows.join(lk, on=[rows["element_type_id"] == lk["l_element_type_id"],
                             covers(rows[date], lk["l_effective_start_date"],
                                    lk["l_effective_end_date"]),
                             link_criteria_match(rows, lk, "a_", "l_")])


def _join_address(rows: DataFrame, t: PayrollTables, keyflex: str, pfx: str) -> DataFrame:
    alloc = _allocation_address(t, pfx)
    return rows.join(alloc, rows[keyflex] == alloc[pfx + "keyflex"])


@query
def deferred_deductions(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Prepaid employee deductions of the month, netted per link address and sign."""
    rows = dated_double_deductions(t, p, EMPLOYEE_DEDUCTION_CLASSES).withColumn(
        "element_type_id", F.col("base_element_id"))
    rows = _join_address(with_matching_links(rows, t, "element_effective_date"), t,
                         "l_cost_allocation_keyflex_id", "")
    out = rows.groupBy(*DEDUCTION_KEYS, "sign").agg(
        F.sum("signed_value").cast(AMOUNT).alias("amount"))
    return out.select(*DEDUCTION_KEYS, "amount", F.lit("DD").alias("source"),
                      F.col("sign").cast("int").alias("sign"))


@query
def deferred_employer_liabilities(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Prepaid employer liabilities of the month: link account on object 2201 against the offset."""
    rows = dated_double_deductions(t, p, EMPLOYER_CLASSES).withColumn(
        "element_type_id", F.col("base_element_id"))
    rows = _join_address(with_matching_links(rows, t, "element_effective_date"), t,
                         "l_cost_allocation_keyflex_id", "dr_")
    out = rows.groupBy("element_name", "attribute6", "dr_account", "dr_sub_account", "sign").agg(
        F.sum("signed_value").cast(AMOUNT).alias("amount"))
    return out.select("element_name", "attribute6", "dr_account", "dr_sub_account",
                      F.lit(PREPAID_OBJECT).alias("dr_object"),
                      F.lit(EMPLOYER_OFFSET_ACCOUNT).alias("cr_account"),
                      F.lit(EMPLOYER_OFFSET_OBJECT).alias("cr_object"),
                      F.col("sign").cast("int").alias("sign"), "amount")


@query
def deferred_net_adjustment(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Net-pay correction for prepaid deductions (payroll 99 regular runs only): effective - processed."""
    gate = p.is_regular and p.payroll == 99
    rows = dated_double_deductions(t, p, DEFERRED_DEDUCTION_CLASSES).filter(F.lit(gate))
    eff = F.coalesce(F.sum(F.when(F.col("sign") == -1, F.col("element_entry_value"))), F.lit(0))
    proc = F.coalesce(F.sum(F.when(F.col("sign") == 1, F.col("element_entry_value"))), F.lit(0))
    return rows.agg(eff.cast(AMOUNT).alias("effective_total"),
                    proc.cast(AMOUNT).alias("processed_total"),
                    (eff - proc).cast(AMOUNT).alias("adjustment"))


def with_link_addresses(rows: DataFrame, t: PayrollTables, wanted: Column | None = None) -> DataFrame:
    """Pair costed rows with the cost and balancing addresses of every matching element link.

    With a condition, rows that don't meet it stay single and get no address.
    """
    links = t.element_links
    lk = links.select(*(F.col(c).alias("l_" + c) for c in links.columns))
    lk = F.broadcast(_join_address(_join_address(lk, t, "l_cost_allocation_keyflex_id", "dr_"), t, "l_balancing_keyflex_id", "cr_"))
    match = [rows["element_type_id"] == lk["l_element_type_id"],
             covers(rows["effective_date"], lk["l_effective_start_date"], lk["l_effective_end_date"]),
             link_criteria_match(rows, lk, "a_", "l_")]
    if wanted is None:
        return rows.join(lk, match)
    return rows.join(lk, [*match, wanted], "left").filter(~wanted | F.col("l_element_link_id").isNotNull())


@query
def employer_liabilities(t: PayrollTables, p: RunParameters) -> DataFrame:
    """The period's employer taxes and liabilities by element and link cost/balancing addresses."""
    return _sum_by(branch_rows(t, p, "employer"), EMPLOYER_KEYS, F.col("amount"))


@query
def distributed_earnings(t: PayrollTables, p: RunParameters) -> DataFrame:
    """The period's unreversed pre-distributed earnings lines, signed, with person and funding."""
    lines = t.distribution_lines.filter(
        F.col("reversal_entry_flag").isNull() & (F.col("adjustment") == "N")
        & in_period(F.col("header_effective_date"), p)
        & run_type_matches(F.col("payroll_run_type"), p, include_unknown=False))
    el = F.broadcast(elements_prefixed(t))
    rows = lines.join(el, on=[lines["element_type_id"] == el["e_element_type_id"],
                              covers(lines["distribution_date"], el["e_effective_start_date"],
                                     el["e_effective_end_date"])])
    asg = assignments_prefixed(t).filter(F.col("a_payroll_id") == p.payroll)
    rows = rows.join(asg, on=[rows["assignment_id"] == asg["a_assignment_id"],
                              covers(rows["distribution_date"], asg["a_effective_start_date"],
                                     asg["a_effective_end_date"])])
    person = t.assignments.select(F.col("assignment_id").alias("h_assignment_id"),
                                  F.col("effective_start_date").alias("h_start"),
                                  F.col("effective_end_date").alias("h_end"),
                                  F.col("full_name").alias("h_full_name"))
    rows = rows.join(person, on=[rows["assignment_id"] == person["h_assignment_id"],
                                 covers(rows["header_effective_date"], person["h_start"],
                                        person["h_end"])])
    seg10 = t.cost_allocations.select(F.col("cost_allocation_keyflex_id").alias("s_keyflex"),
                                      F.col("segment10").alias("s_segment10"))
    rows = rows.join(seg10, rows["cost_allocation_keyflex_id"] == seg10["s_keyflex"], "left")
    alloc_cpp = F.trim(F.col("s_segment10")).try_cast(RATE)
    return rows.select(
        "pre_gen_dist_line_id", F.col("a_assignment_number").alias("assignment_number"),
        F.col("h_full_name").alias("full_name"), F.col("e_element_name").alias("element_name"),
        F.substring("a_job_name", 1, 6).alias("job_class"), "gl_account", "gl_sub_account",
        "cost_allocation_keyflex_id", "partial_fringe",
        F.coalesce(F.col("cpp_rate"), alloc_cpp).cast(RATE).alias("cpp_rate"),
        "distribution_date",
        distribution_sign("distribution_amount", "dr_cr_flag").cast(AMOUNT).alias("amount"),
        F.lit("PRE_GEN").alias("source"))


@query
def nonpayroll_earnings(t: PayrollTables, p: RunParameters) -> DataFrame:
    """The period's costed non-payroll payments, one signed row per cost."""
    return branch_rows(t, p, "nonpayroll").select(
        "cost_id", F.col("a_assignment_number").alias("assignment_number"),
        F.col("a_full_name").alias("full_name"), "element_name", "job_class", "account",
        "sub_account", "object", "effective_date",
        F.col("amount").cast(AMOUNT).alias("amount"),
        F.lit("NONPAYROLL").alias("source"))


CASH_KEYS = ("assignment_number", "full_name", "element_name", "job_class", "account", "object")


@query
def cash_payments(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Employee deductions taken back as cash through balance adjustments (regular runs)."""
    rows = branch_rows(t, p, "cash").drop("job_class")
    job = t.assignments.filter(covers(F.lit(p.end_date), F.col("effective_start_date"),
                                      F.col("effective_end_date"))).select(
        F.col("assignment_id").alias("j_assignment_id"),
        F.substring("job_name", 1, 6).alias("job_class"))
    rows = rows.join(job, rows["a_assignment_id"] == job["j_assignment_id"])
    rows = rows.withColumns({"assignment_number": F.col("a_assignment_number"),
                             "full_name": F.col("a_full_name")})
    return _sum_by(rows, CASH_KEYS, F.col("amount"))


def net_pay_action_rows(t: PayrollTables, p: RunParameters) -> DataFrame:
    """The period's run actions of the run type, per assignment version on the payroll at date earned."""
    acts = t.pay_actions.filter(in_period(F.col("effective_date"), p)
                                & run_type_matches(F.col("action_type"), p))
    asg = t.assignments.filter(F.col("payroll_id") == p.payroll).select(
        F.col("assignment_id").alias("v_assignment_id"), "assignment_number",
        F.col("effective_start_date").alias("v_start"), F.col("effective_end_date").alias("v_end"))
    rows = acts.join(asg, on=[acts["assignment_id"] == asg["v_assignment_id"],
                              covers(acts["date_earned"], asg["v_start"], asg["v_end"])])
    return rows.withColumn("net", F.coalesce(F.col("net_balance"), F.lit(0)).cast(AMOUNT))


@query
def net_pay_actions(t: PayrollTables, p: RunParameters) -> DataFrame:
    """The period's run actions whose Net balance makes up net pay, with that balance."""
    return net_pay_action_rows(t, p).select("assignment_action_id", "assignment_id",
                                            "assignment_number", "date_earned", "net")


@query
def net_balance_total(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Total Net balance over the period's qualifying run actions: the opening term of net pay."""
    return net_pay_action_rows(t, p).agg(
        F.count(F.lit(1)).alias("action_count"),
        F.coalesce(F.sum("net"), F.lit(0)).cast(AMOUNT).alias("net_total"))


@query
def posting_date(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Effective date stamped on deduction, employer and net-pay lines of a run."""
    acts = t.pay_actions.filter((F.col("payroll_id") == p.payroll)
                                & (F.col("action_type") == p.run_type)
                                & (F.col("effective_date") == F.lit(p.end_date)))
    return acts.agg(F.coalesce(F.max("date_earned"), F.lit(p.end_date)).alias("posting_date"))


# Reference SQL -------------------------------------------------------------------------------

# The period's costed rows with every column the extracts need; each query filters it further.
COSTED_CTE = """
cr AS (
  SELECT c.cost_id, c.debit_or_credit, c.costed_value, a.assignment_action_id, a.action_type,
         a.run_type, a.payroll_id AS action_payroll_id, a.effective_date, r.element_type_id,
         e.element_name, e.classification_id, e.classification_name, e.attribute6,
         e.third_party_pay_only_flag, e.element_set_names, s.assignment_id, s.assignment_number,
         s.full_name, s.payroll_id AS asg_payroll_id, substr(s.job_name, 1, 6) AS job_class,
         substr(nullif(ca.segment1, ''), 1, 7) AS account,
         substr(nullif(ca.segment13, ''), 1, 5) AS sub_account,
         substr(nullif(ca.segment2, ''), 1, 4) AS object
  FROM costs c
  JOIN pay_actions a ON a.assignment_action_id = c.assignment_action_id
  JOIN run_results r ON r.run_result_id = c.run_result_id
  JOIN elements e ON e.element_type_id = r.element_type_id
   AND a.effective_date BETWEEN e.effective_start_date AND e.effective_end_date
  JOIN cost_allocations ca ON ca.cost_allocation_keyflex_id = c.cost_allocation_keyflex_id
  JOIN assignments s ON s.assignment_id = a.assignment_id
   AND a.effective_date BETWEEN s.effective_start_date AND s.effective_end_date
  WHERE c.balance_or_cost = 'C' AND a.action_status = 'C'
    AND a.effective_date BETWEEN $start_date AND $end_date),
adj AS (
  SELECT DISTINCT k.assignment_action_id AS costing_action_id, rb.element_type_id
  FROM pay_actions k, unnest(k.locked_action_ids) AS l(locked_id)
  JOIN pay_actions b ON b.assignment_action_id = l.locked_id AND b.action_type = 'B'
  JOIN run_results rb ON rb.assignment_action_id = b.assignment_action_id)"""

_CREDIT_POS = "CASE WHEN debit_or_credit = 'D' THEN -costed_value ELSE costed_value END"
_DEBIT_POS = "CASE WHEN debit_or_credit = 'C' THEN -costed_value ELSE costed_value END"
_KEYS = "element_name, classification_name, attribute6, account, sub_account, object"
_IS_ADJ = ("EXISTS (SELECT 1 FROM adj WHERE adj.costing_action_id = cr.assignment_action_id "
           "AND adj.element_type_id = cr.element_type_id)")
_RUN_TYPE = "coalesce(run_type IN ($run_types), FALSE)"
_ANY_CLASS = (f"action_payroll_id = $payroll AND ((action_type = 'C' AND {_RUN_TYPE}) "
              "OR (action_type = 'B' AND $is_regular))")

REGULAR_DEDUCTIONS_SQL = f"""
WITH {COSTED_CTE}
SELECT {_KEYS}, CAST(sum({_CREDIT_POS}) AS DECIMAL(19,2)) AS amount, 'Reg' AS source
FROM cr
WHERE action_type = 'C' AND action_payroll_id = $payroll AND {_RUN_TYPE}
  AND (classification_id IN (28, 30, 31, 32, 36)
       OR (classification_id = 35 AND element_name LIKE 'Adjust%'))
  AND NOT {_IS_ADJ}
GROUP BY {_KEYS}
"""

ADJUSTED_DEDUCTIONS_SQL = f"""
WITH {COSTED_CTE}
SELECT {_KEYS}, CAST(sum({_CREDIT_POS}) AS DECIMAL(19,2)) AS amount, 'Reg' AS source
FROM cr
WHERE $is_regular AND action_type = 'C' AND action_payroll_id = $payroll
  AND classification_id IN (28, 30, 31, 32, 36) AND {_IS_ADJ}
GROUP BY {_KEYS}
"""

TAX_ARREARS_DEDUCTIONS_SQL = f"""
WITH {COSTED_CTE}
SELECT {_KEYS}, CAST(sum({_CREDIT_POS}) AS DECIMAL(19,2)) AS amount, 'Reg' AS source
FROM cr WHERE {_ANY_CLASS} AND list_contains(element_set_names, 'TAX_ARREARS')
GROUP BY {_KEYS}
"""

THIRD_PARTY_CHECKS_SQL = f"""
WITH {COSTED_CTE}
SELECT {_KEYS}, CAST(sum({_CREDIT_POS}) AS DECIMAL(19,2)) AS amount
FROM cr WHERE {_ANY_CLASS} AND third_party_pay_only_flag = 'Y'
GROUP BY {_KEYS}
"""


def _dd_sql(classes: str) -> str:
    return f"""
dd AS (
  SELECT d.*, e.element_name, e.classification_name, e.attribute6, s.job_id, s.position_id,
         s.people_group_id, s.organization_id, s.location_id, s.grade_id, s.pay_basis_id,
         s.employment_category, s.payroll_id
  FROM double_deductions d
  JOIN elements e ON e.element_type_id = d.base_element_id AND e.classification_id IN ({classes})
   AND d.element_effective_date BETWEEN e.effective_start_date AND e.effective_end_date
  JOIN assignments s ON s.assignment_id = d.assignment_id AND s.payroll_id = $payroll
   AND d.element_effective_date BETWEEN s.effective_start_date AND s.effective_end_date
  WHERE $is_regular),
signed AS (
  SELECT dd.*, -1 AS sign, -element_entry_value AS v FROM dd
   WHERE element_effective_date >= $month_start AND element_effective_date < $next_month_start
  UNION ALL
  SELECT dd.*, 1 AS sign, element_entry_value AS v FROM dd
   WHERE batch_process_date >= $month_start AND batch_process_date < $next_month_start)"""


DEFERRED_DEDUCTIONS_SQL = f"""
WITH {_dd_sql('28, 30, 31, 32, 36')}
SELECT x.element_name, x.classification_name, x.attribute6,
       substr(nullif(ca.segment1, ''), 1, 7) AS account,
       substr(nullif(ca.segment13, ''), 1, 5) AS sub_account,
       substr(nullif(ca.segment2, ''), 1, 4) AS object,
       CAST(sum(x.v) AS DECIMAL(19,2)) AS amount, 'DD' AS source, CAST(x.sign AS INTEGER) AS sign
FROM signed x
JOIN element_links l ON l.element_type_id = x.base_element_id
 AND x.element_effective_date BETWEEN l.effective_start_date AND l.effective_end_date
 AND {link_match_sql('x', 'l')}
JOIN cost_allocations ca ON ca.cost_allocation_keyflex_id = l.cost_allocation_keyflex_id
GROUP BY 1, 2, 3, 4, 5, 6, x.sign
"""

DEFERRED_EMPLOYER_LIABILITIES_SQL = f"""
WITH {_dd_sql('29, 33')}
SELECT x.element_name, x.attribute6,
       substr(nullif(ca.segment1, ''), 1, 7) AS dr_account,
       substr(nullif(ca.segment13, ''), 1, 5) AS dr_sub_account,
       '2201' AS dr_object, '2462010' AS cr_account, '1627' AS cr_object,
       CAST(x.sign AS INTEGER) AS sign, CAST(sum(x.v) AS DECIMAL(19,2)) AS amount
FROM signed x
JOIN element_links l ON l.element_type_id = x.base_element_id
 AND x.element_effective_date BETWEEN l.effective_start_date AND l.effective_end_date
 AND {link_match_sql('x', 'l')}
JOIN cost_allocations ca ON ca.cost_allocation_keyflex_id = l.cost_allocation_keyflex_id
GROUP BY 1, 2, 3, 4, x.sign
"""

DEFERRED_NET_ADJUSTMENT_SQL = f"""
WITH {_dd_sql('28, 30, 31, 32, 35, 36')}
SELECT CAST(coalesce(sum(element_entry_value) FILTER (WHERE sign = -1), 0) AS DECIMAL(19,2)) AS effective_total,
       CAST(coalesce(sum(element_entry_value) FILTER (WHERE sign = 1), 0) AS DECIMAL(19,2)) AS processed_total,
       CAST(coalesce(sum(element_entry_value) FILTER (WHERE sign = -1), 0)
          - coalesce(sum(element_entry_value) FILTER (WHERE sign = 1), 0) AS DECIMAL(19,2)) AS adjustment
FROM signed WHERE $is_regular AND $payroll = 99
"""

EMPLOYER_LIABILITIES_SQL = f"""
WITH r AS (
  SELECT c.debit_or_credit, c.costed_value, a.effective_date, x.element_type_id, e.element_name,
         e.attribute6, s.job_id, s.position_id, s.people_group_id, s.organization_id,
         s.location_id, s.grade_id, s.pay_basis_id, s.employment_category, s.payroll_id
  FROM costs c
  JOIN pay_actions a ON a.assignment_action_id = c.assignment_action_id
  JOIN run_results x ON x.run_result_id = c.run_result_id
  JOIN elements e ON e.element_type_id = x.element_type_id AND e.classification_id IN (29, 33)
   AND a.effective_date BETWEEN e.effective_start_date AND e.effective_end_date
  JOIN assignments s ON s.assignment_id = a.assignment_id
   AND a.effective_date BETWEEN s.effective_start_date AND s.effective_end_date
  WHERE c.balance_or_cost = 'C' AND a.action_type = 'C' AND a.action_status = 'C'
    AND a.payroll_id = $payroll AND a.effective_date BETWEEN $start_date AND $end_date
    AND coalesce(a.run_type IN ($run_types), FALSE))
SELECT r.element_name, r.attribute6,
       substr(nullif(dr.segment1, ''), 1, 7) AS dr_account,
       substr(nullif(dr.segment13, ''), 1, 5) AS dr_sub_account,
       substr(nullif(dr.segment2, ''), 1, 4) AS dr_object,
       substr(nullif(cr.segment1, ''), 1, 7) AS cr_account,
       substr(nullif(cr.segment13, ''), 1, 5) AS cr_sub_account,
       substr(nullif(cr.segment2, ''), 1, 4) AS cr_object,
       CAST(sum(CASE WHEN r.debit_or_credit = 'C' THEN -r.costed_value ELSE r.costed_value END) AS DECIMAL(19,2)) AS amount
FROM r
JOIN element_links l ON l.element_type_id = r.element_type_id
 AND r.effective_date BETWEEN l.effective_start_date AND l.effective_end_date
 AND {link_match_sql('r', 'l')}
JOIN cost_allocations dr ON dr.cost_allocation_keyflex_id = l.cost_allocation_keyflex_id
JOIN cost_allocations cr ON cr.cost_allocation_keyflex_id = l.balancing_keyflex_id
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
"""

DISTRIBUTED_EARNINGS_SQL = """
SELECT d.pre_gen_dist_line_id, s.assignment_number, h.full_name, e.element_name,
       substr(s.job_name, 1, 6) AS job_class, d.gl_account, d.gl_sub_account,
       d.cost_allocation_keyflex_id, d.partial_fringe,
       CAST(coalesce(d.cpp_rate, TRY_CAST(trim(ca.segment10) AS DECIMAL(7,4))) AS DECIMAL(7,4)) AS cpp_rate,
       d.distribution_date,
       CAST(CASE WHEN d.dr_cr_flag = 'D' THEN d.distribution_amount ELSE -d.distribution_amount END AS DECIMAL(19,2)) AS amount,
       'PRE_GEN' AS source
FROM distribution_lines d
JOIN elements e ON e.element_type_id = d.element_type_id
 AND d.distribution_date BETWEEN e.effective_start_date AND e.effective_end_date
JOIN assignments s ON s.assignment_id = d.assignment_id AND s.payroll_id = $payroll
 AND d.distribution_date BETWEEN s.effective_start_date AND s.effective_end_date
JOIN assignments h ON h.assignment_id = d.assignment_id
 AND d.header_effective_date BETWEEN h.effective_start_date AND h.effective_end_date
LEFT JOIN cost_allocations ca ON ca.cost_allocation_keyflex_id = d.cost_allocation_keyflex_id
WHERE d.reversal_entry_flag IS NULL AND d.adjustment = 'N'
  AND d.header_effective_date BETWEEN $start_date AND $end_date
  AND coalesce(d.payroll_run_type IN ($run_types_no_unknown), FALSE)
"""

NONPAYROLL_EARNINGS_SQL = f"""
WITH {COSTED_CTE}
SELECT cost_id, assignment_number, full_name, element_name, job_class, account, sub_account,
       object, effective_date, CAST({_DEBIT_POS} AS DECIMAL(19,2)) AS amount,
       'NONPAYROLL' AS source
FROM cr
WHERE action_type = 'C' AND {_RUN_TYPE} AND classification_id = 35
  AND NOT element_name LIKE 'Adjust%' AND asg_payroll_id = $payroll
"""

CASH_PAYMENTS_SQL = f"""
WITH {COSTED_CTE},
job AS (SELECT assignment_id, substr(job_name, 1, 6) AS job_class FROM assignments
        WHERE $end_date BETWEEN effective_start_date AND effective_end_date)
SELECT cr.assignment_number, cr.full_name, cr.element_name, job.job_class, cr.account, cr.object,
       CAST(sum({_CREDIT_POS}) AS DECIMAL(19,2)) AS amount
FROM cr JOIN job ON job.assignment_id = cr.assignment_id
WHERE $is_regular AND cr.action_type = 'C' AND cr.action_payroll_id = $payroll
  AND cr.classification_id IN (28, 30, 31, 32, 36) AND {_IS_ADJ}
GROUP BY 1, 2, 3, 4, 5, 6
"""

NET_PAY_ACTIONS_CTE = """
np AS (
  SELECT a.assignment_action_id, a.assignment_id, s.assignment_number, a.date_earned,
         CAST(coalesce(a.net_balance, 0) AS DECIMAL(19,2)) AS net
  FROM pay_actions a
  JOIN assignments s ON s.assignment_id = a.assignment_id AND s.payroll_id = $payroll
   AND a.date_earned BETWEEN s.effective_start_date AND s.effective_end_date
  WHERE a.effective_date BETWEEN $start_date AND $end_date
    AND a.action_type IN ($run_types))"""

NET_PAY_ACTIONS_SQL = f"WITH {NET_PAY_ACTIONS_CTE} SELECT * FROM np"

NET_BALANCE_TOTAL_SQL = f"""
WITH {NET_PAY_ACTIONS_CTE}
SELECT CAST(count(*) AS BIGINT) AS action_count,
       CAST(coalesce(sum(net), 0) AS DECIMAL(19,2)) AS net_total FROM np
"""

POSTING_DATE_SQL = """
SELECT coalesce(max(date_earned), $end_date) AS posting_date FROM pay_actions
WHERE payroll_id = $payroll AND action_type = $run_type AND effective_date = $end_date
"""
