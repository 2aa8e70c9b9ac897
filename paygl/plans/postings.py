"""Deduction, employer, third-party, cash and net-pay postings.

Each rule projects one grouped extract row into one posting (a signed amount
with a debit and a credit address); :func:`paygl.operators.posting.double_entry`
turns postings into journal legs.  The extracts are already aggregated by
ledger address, so these plans work on a few rows per address and element;
chart lookups join the (configuration-sized) ledger account table after the
grouping, never before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygl.functions.columns import AMOUNT, round_money
from paygl.operators.matching import resolved_ledger, strict_chart_lookup
from paygl.operators.posting import TAIL_JOB, TAIL_SHORT, TAIL_SUMMARY, address, double_entry, posting
from paygl.params import (
    BANK_ACCOUNT,
    BANK_OBJECT,
    CASH_PAYMENT_ACCOUNT,
    CASH_PAYMENT_REROUTE,
    DEFAULT_CHART,
    EIC_ADJUSTMENT_ELEMENT,
    NONPAYROLL_CLASS_NAME,
    PREPAID_OBJECT,
    RunParameters,
)
from paygl.plans import extracts as x
from paygl.plans.clearing import Clearing
from paygl.plans.common import DEDUCTION_KEYS, query
from paygl.plans.earnings import coded_earnings, earning_postings
from paygl.sources.tables import PayrollTables

SECTION_CASH = 2
SECTION_DEDUCTIONS = 3
SECTION_EMPLOYER = 4
SECTION_THIRD_PARTY = 5
SECTION_NET = 7

DOC_DEDUCT = "PAYROLL-DEDUCT"
DOC_EMPLOYER = "PAYROLL-EMPLIA"
DOC_THIRD_PARTY = "PAYROLL-TPC"
DOC_BANK = "PAYROLL-BANK05"
DOC_NET = "PAYROLL-NETPAY"


def posting_date_value(t: PayrollTables, p: RunParameters) -> Column:
    """The effective date of summary lines, looked up when the plan runs."""
    return x.posting_date.build(t, p).scalar()


def _source_key(*cols: str) -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def _null() -> Column:
    return F.lit(None).cast("string")


# Cash payments -------------------------------------------------------------------------------

def cash_groups(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Cash-returned deductions by person, element and account, rounded, zeros dropped."""
    rows = x.adjusted_deduction_rows(t, p).withColumns(
        {"assignment_number": F.col("a_assignment_number"), "full_name": F.col("a_full_name")})
    sums = rows.groupBy("assignment_number", "full_name", "element_name", "account", "object").agg(
        round_money(F.sum(F.when(F.col("debit_or_credit") == "D", -F.col("costed_value"))
                          .otherwise(F.col("costed_value")))).alias("amount"))
    return sums.filter(F.col("amount") != 0)


@query
def cash_postings(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Cash-returned deductions: debit the deduction account on object 2201, credit earnings clearing."""
    pos = F.col("amount") > 0
    acct, obj = F.col("account"), F.lit(PREPAID_OBJECT)
    c_acct, c_obj = (F.lit(part(p.earnings_clearing)) for part in (p.clearing.account, p.clearing.object))
    return cash_groups(t, p).select(
        "assignment_number", "full_name", "element_name",
        F.col("account").alias("source_account"), F.col("object").alias("source_object"),
        F.when(pos, acct).otherwise(c_acct).alias("debit_account"),
        F.when(pos, obj).otherwise(c_obj).alias("debit_object"),
        F.when(pos, c_acct).otherwise(acct).alias("credit_account"),
        F.when(pos, c_obj).otherwise(obj).alias("credit_object"),
        F.abs("amount").cast(AMOUNT).alias("amount"))


def cash_section(t: PayrollTables, p: RunParameters, eff_date: Column) -> DataFrame:
    """Journal postings of cash payments (job class dated by the end date, as the feed shows it).

    The chart is the cash account's own active chart, else 'CO'.
    """
    clr = Clearing(t, p)
    rows = x.cash_payments.build(t, p)
    ledger = F.broadcast(resolved_ledger(t.gl_accounts.where("inactive_flag = 'N'")).select(
        F.col("account_nbr").alias("_c_nbr"), F.col("chart_cd").alias("_c_chart")))
    rows = rows.join(ledger, rows["account"] == ledger["_c_nbr"], "left")
    debit = address(F.coalesce(F.col("_c_chart"), F.lit(DEFAULT_CHART)), F.col("account"), None,
                    PREPAID_OBJECT, F.col("assignment_number"), TAIL_JOB)
    credit = address(DEFAULT_CHART, clr.account("earnings"), None, clr.object("earnings"),
                     F.col("assignment_number"), TAIL_JOB)
    return rows.select(*posting(
        SECTION_CASH, _source_key("assignment_number", "element_name", "job_class", "account",
                                  "object"), 1, "salary", debit, credit, F.col("full_name"),
        F.col("amount"), eff_date, F.col("job_class"),
        element_name=F.col("element_name")))


# Deductions ----------------------------------------------------------------------------------

def deduction_groups(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Regular, adjusted, arrears and deferred deduction groups, each a row (branches not merged)."""
    reg = x.regular_deductions.build(t, p).withColumn("sign", F.lit(None).cast("int"))
    adj = x.adjusted_deductions.build(t, p).withColumn("sign", F.lit(None).cast("int"))
    arr = x.tax_arrears_deductions.build(t, p).withColumn("sign", F.lit(None).cast("int"))
    dd = x.deferred_deductions.build(t, p)
    return (reg.withColumn("branch", F.lit("regular"))
            .unionByName(adj.withColumn("branch", F.lit("adjusted")))
            .unionByName(arr.withColumn("branch", F.lit("arrears")))
            .unionByName(dd.withColumn("branch", F.lit("deferred"))))


def _deduction_routes(groups: DataFrame, clearing_account: Column, clearing_object: Column) -> DataFrame:
    """Add debit (clearing) and credit (deduction) addresses and the control category."""
    cash = F.col("account") == CASH_PAYMENT_ACCOUNT
    dd = F.col("source") == "DD"
    return groups.withColumns({
        "dr_account": clearing_account,
        "dr_object": F.when(dd, F.lit(PREPAID_OBJECT)).otherwise(clearing_object),
        "cr_account": F.when(cash, F.lit(CASH_PAYMENT_REROUTE)).otherwise(F.col("account")),
        "cr_sub_account": F.when(cash, _null()).otherwise(F.col("sub_account")),
        "category": F.when(cash, F.lit("cash")).when(dd, F.lit("dd")).otherwise(F.lit("deduction")),
    })


def _with_charts(rows: DataFrame, gl: DataFrame) -> DataFrame:
    rows = strict_chart_lookup(rows, gl, "dr_account", "dr_chart")
    return strict_chart_lookup(rows, gl, "cr_account", "cr_chart")


def deduction_section(t: PayrollTables, p: RunParameters, eff_date: Column) -> DataFrame:
    """Postings of all deduction groups against earnings clearing, charts from the ledger.

    Groups that round to zero post nothing; the chart of each leg's account
    must have exactly one active ledger row or the job fails when it runs.
    """
    clr = Clearing(t, p)
    groups = deduction_groups(t, p).withColumn("amount", round_money(F.col("amount")))
    rows = _with_charts(_deduction_routes(groups.filter(F.col("amount") != 0), clr.account("earnings"), clr.object("earnings")),
                        t.gl_accounts)
    debit = address(F.col("dr_chart"), F.col("dr_account"), None, F.col("dr_object"),
                    DOC_DEDUCT, TAIL_SUMMARY)
    credit = address(F.col("cr_chart"), F.col("cr_account"), F.col("cr_sub_account"),
                     F.col("object"), DOC_DEDUCT, TAIL_SUMMARY)
    return rows.select(*posting(
        SECTION_DEDUCTIONS, _source_key("branch", *DEDUCTION_KEYS, "sign"), 1,
        F.col("category"), debit, credit, F.col("element_name"), F.col("amount"),
        eff_date, line_type=F.col("source"), element_name=F.col("element_name"),
        classification_name=F.col("classification_name")))


@query
def deduction_postings(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Journal legs of every deduction group against earnings clearing, with ledger charts."""
    return double_entry(deduction_section(t, p, posting_date_value(t, p)))


@query
def deduction_journal(t: PayrollTables, p: RunParameters) -> DataFrame:
    """The period's regular deductions as double-entry legs against earnings clearing.

    Fails when it runs if a leg's account lacks exactly one active ledger row.
    """
    groups = x.regular_deductions.build(t, p).withColumn("amount", round_money(F.col("amount")))
    clearing = (F.lit(part(p.earnings_clearing)) for part in (p.clearing.account, p.clearing.object))
    rows = _with_charts(_deduction_routes(groups.filter(F.col("amount") != 0), *clearing), t.gl_accounts)
    pos = F.col("amount") > 0
    legs = F.array(
        F.struct(F.lit(1).alias("leg"), F.col("dr_chart").alias("chart"),
                 F.col("dr_account").alias("account"), _null().alias("sub_account"),
                 F.col("dr_object").alias("object"),
                 F.when(pos, F.lit("D")).otherwise(F.lit("C")).alias("side")),
        F.struct(F.lit(2).alias("leg"), F.col("cr_chart").alias("chart"),
                 F.col("cr_account").alias("account"), F.col("cr_sub_account").alias("sub_account"),
                 F.col("object").alias("object"),
                 F.when(pos, F.lit("C")).otherwise(F.lit("D")).alias("side")))
    out = rows.select("element_name", "classification_name", "attribute6",
                      F.col("account").alias("ded_account"),
                      F.col("sub_account").alias("ded_sub_account"),
                      F.col("object").alias("ded_object"), F.abs("amount").alias("_amt"),
                      F.explode(legs).alias("l"))
    return out.select("element_name", "classification_name", "attribute6", "ded_account",
                      "ded_sub_account", "ded_object", F.col("l.leg").cast("int").alias("leg"),
                      F.col("l.chart").alias("chart"), F.col("l.account").alias("account"),
                      F.col("l.sub_account").alias("sub_account"),
                      F.col("l.object").alias("object"), F.col("l.side").alias("side"),
                      F.col("_amt").cast(AMOUNT).alias("amount"))


# Employer liabilities ------------------------------------------------------------------------

def employer_section(t: PayrollTables, p: RunParameters, eff_date: Column) -> DataFrame:
    """Current and deferred employer liabilities, chart 'CO', credit leg written first."""
    cur = x.employer_liabilities.build(t, p)
    cur_posts = cur.select(*posting(
        SECTION_EMPLOYER, _source_key("element_name", "attribute6", *x.EMPLOYER_KEYS[2:]), 1,
        "employer",
        address(DEFAULT_CHART, F.col("dr_account"), F.col("dr_sub_account"), F.col("dr_object"),
                DOC_EMPLOYER, TAIL_SUMMARY),
        address(DEFAULT_CHART, F.col("cr_account"), F.col("cr_sub_account"), F.col("cr_object"),
                DOC_EMPLOYER, TAIL_SUMMARY),
        F.col("element_name"), F.col("amount"), eff_date, credit_first=True,
        element_name=F.col("element_name")))
    dd = x.deferred_employer_liabilities.build(t, p)
    dd_posts = dd.select(*posting(
        SECTION_EMPLOYER, _source_key("element_name", "attribute6", "dr_account",
                                      "dr_sub_account", "sign"), 2, "employer",
        address(DEFAULT_CHART, F.col("dr_account"), F.col("dr_sub_account"), F.col("dr_object"),
                DOC_EMPLOYER, TAIL_SUMMARY),
        address(DEFAULT_CHART, F.col("cr_account"), None, F.col("cr_object"), DOC_EMPLOYER,
                TAIL_SUMMARY),
        F.col("element_name"), F.col("amount"), eff_date, credit_first=True,
        line_type=F.lit("DD"), element_name=F.col("element_name")))
    return cur_posts.unionByName(dd_posts)


@query
def employer_postings(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Journal legs of current and deferred employer liabilities, credit leg first."""
    return double_entry(employer_section(t, p, posting_date_value(t, p)))


# Third-party checks --------------------------------------------------------------------------

def third_party_section(t: PayrollTables, p: RunParameters, eff_date: Column) -> DataFrame:
    """Third-party deductions: debit the liability (PAYROLL-TPC), credit the bank (PAYROLL-BANK05)."""
    rows = x.third_party_checks.build(t, p)
    debit = address(DEFAULT_CHART, F.col("account"), F.col("sub_account"), F.col("object"),
                    DOC_THIRD_PARTY, TAIL_SHORT)
    credit = address(DEFAULT_CHART, BANK_ACCOUNT, None, BANK_OBJECT, DOC_BANK, TAIL_SUMMARY)
    return rows.select(*posting(
        SECTION_THIRD_PARTY, _source_key(*DEDUCTION_KEYS), 1, "third_party", debit, credit,
        F.col("element_name"), F.col("amount"), eff_date,
        element_name=F.col("element_name"), classification_name=F.col("classification_name")))


@query
def third_party_postings(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Third-party deductions as two legs: liability address and the bank account."""
    rows = x.third_party_checks.build(t, p).withColumn("amount", round_money(F.col("amount")))
    rows = rows.filter(F.col("amount") != 0)
    pos = F.col("amount") > 0
    legs = F.array(
        F.struct(F.lit(1).alias("leg"), F.col("account").alias("account"),
                 F.col("sub_account").alias("sub_account"), F.col("object").alias("object"),
                 F.lit(DOC_THIRD_PARTY).alias("document"),
                 F.when(pos, F.lit("D")).otherwise(F.lit("C")).alias("side")),
        F.struct(F.lit(2).alias("leg"), F.lit(BANK_ACCOUNT).alias("account"),
                 _null().alias("sub_account"), F.lit(BANK_OBJECT).alias("object"),
                 F.lit(DOC_BANK).alias("document"),
                 F.when(pos, F.lit("C")).otherwise(F.lit("D")).alias("side")))
    out = rows.select("element_name", "classification_name", "attribute6",
                      F.col("account").alias("src_account"),
                      F.col("sub_account").alias("src_sub_account"),
                      F.col("object").alias("src_object"), F.abs("amount").alias("_amt"),
                      F.explode(legs).alias("l"))
    return out.select("element_name", "classification_name", "attribute6", "src_account",
                      "src_sub_account", "src_object", F.col("l.leg").cast("int").alias("leg"),
                      F.lit(DEFAULT_CHART).alias("chart"), F.col("l.account").alias("account"),
                      F.col("l.sub_account").alias("sub_account"),
                      F.col("l.object").alias("object"), F.col("l.document").alias("document"),
                      F.col("l.side").alias("side"), F.col("_amt").cast(AMOUNT).alias("amount"))


# Net pay -------------------------------------------------------------------------------------

def net_pay_terms(t: PayrollTables, p: RunParameters, earnings_postings: DataFrame,
                  deduction_postings: DataFrame) -> DataFrame:
    """Signed terms whose sum is net pay.

    Net balances of the qualifying run actions, the deferred net adjustment,
    plus every non-payroll earning (rounded), minus the posted deductions of
    class 'Non-payroll Payments' and those named 'EIC ADJUSTMENT' (an EIC
    adjustment of that class is subtracted twice, as the ledger expects).
    """
    bal = x.net_pay_action_rows(t, p).select(F.lit("net_balance").alias("term"),
                                             F.col("net").alias("value"))
    adj = x.deferred_net_adjustment.build(t, p).select(F.lit("deferred_adjustment").alias("term"),
                                                       F.col("adjustment").alias("value"))
    npay = earnings_postings.filter((F.col("rec_type") == "NONPAYROLL") & (F.col("step") == 1)) \
        .select(F.lit("nonpayroll").alias("term"), round_money(F.col("amount")).alias("value"))
    ded = deduction_postings.filter(F.col("amount") != 0)
    np_class = ded.filter(F.col("classification_name") == NONPAYROLL_CLASS_NAME).select(
        F.lit("nonpayroll_deduction").alias("term"), (-F.col("amount")).alias("value"))
    eic = ded.filter(F.col("element_name") == EIC_ADJUSTMENT_ELEMENT).select(
        F.lit("eic_adjustment").alias("term"), (-F.col("amount")).alias("value"))
    return (bal.unionByName(adj).unionByName(npay).unionByName(np_class).unionByName(eic)
            .withColumn("value", F.col("value").cast(AMOUNT)))


def net_section(terms: DataFrame, t: PayrollTables, p: RunParameters, eff_date: Column) -> DataFrame:
    """One posting: debit earnings clearing (PAYROLL-NETPAY), credit the bank (PAYROLL-BANK05)."""
    clr = Clearing(t, p)
    total = terms.agg(F.coalesce(F.sum("value"), F.lit(0)).cast(AMOUNT).alias("amount"))
    description = F.concat(F.lit("PPE"), F.upper(F.date_format(eff_date, "dd-MMM-yyyy")))
    debit = address(DEFAULT_CHART, clr.account("earnings"), None, clr.object("earnings"),
                    DOC_NET, TAIL_SUMMARY)
    credit = address(DEFAULT_CHART, BANK_ACCOUNT, None, BANK_OBJECT, DOC_BANK, TAIL_SUMMARY)
    return total.select(*posting(SECTION_NET, F.lit("net"), 1, "net", debit, credit,
                                 description, F.col("amount"), eff_date))


@query
def net_pay_posting(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Journal legs of net pay, from earnings clearing to the bank."""
    eff = posting_date_value(t, p)
    earn = earning_postings(coded_earnings(t, p), t, p)
    ded = deduction_section(t, p, eff)
    return double_entry(net_section(net_pay_terms(t, p, earn, ded), t, p, eff))


# Reference SQL -------------------------------------------------------------------------------

CASH_POSTINGS_SQL = f"""
WITH {x.COSTED_CTE},
g AS (
  SELECT assignment_number, full_name, element_name, account, object,
         round(sum(CASE WHEN debit_or_credit = 'D' THEN -costed_value ELSE costed_value END), 2) AS amount
  FROM cr
  WHERE $is_regular AND action_type = 'C' AND action_payroll_id = $payroll
    AND classification_id IN (28, 30, 31, 32, 36)
    AND EXISTS (SELECT 1 FROM adj WHERE adj.costing_action_id = cr.assignment_action_id
                AND adj.element_type_id = cr.element_type_id)
  GROUP BY 1, 2, 3, 4, 5)
SELECT assignment_number, full_name, element_name, account AS source_account, object AS source_object,
       CASE WHEN amount > 0 THEN account ELSE $earnings_account END AS debit_account,
       CASE WHEN amount > 0 THEN '2201' ELSE $earnings_object END AS debit_object,
       CASE WHEN amount > 0 THEN $earnings_account ELSE account END AS credit_account,
       CASE WHEN amount > 0 THEN $earnings_object ELSE '2201' END AS credit_object,
       CAST(abs(amount) AS DECIMAL(19,2)) AS amount
FROM g WHERE amount <> 0
"""

THIRD_PARTY_POSTINGS_SQL = f"""
WITH {x.COSTED_CTE},
g AS (
  SELECT element_name, classification_name, attribute6, account, sub_account, object,
         round(sum(CASE WHEN debit_or_credit = 'D' THEN -costed_value ELSE costed_value END), 2) AS amount
  FROM cr
  WHERE action_payroll_id = $payroll AND third_party_pay_only_flag = 'Y'
    AND ((action_type = 'C' AND coalesce(run_type IN ($run_types), FALSE))
         OR (action_type = 'B' AND $is_regular))
  GROUP BY 1, 2, 3, 4, 5, 6)
SELECT element_name, classification_name, attribute6, account AS src_account,
       sub_account AS src_sub_account, object AS src_object, 1 AS leg, 'CO' AS chart, account,
       sub_account, object, 'PAYROLL-TPC' AS document,
       CASE WHEN amount > 0 THEN 'D' ELSE 'C' END AS side, CAST(abs(amount) AS DECIMAL(19,2)) AS amount
FROM g WHERE amount <> 0
UNION ALL
SELECT element_name, classification_name, attribute6, account, sub_account, object, 2, 'CO',
       '0000500', NULL, '1103', 'PAYROLL-BANK05', CASE WHEN amount > 0 THEN 'C' ELSE 'D' END,
       CAST(abs(amount) AS DECIMAL(19,2))
FROM g WHERE amount <> 0
"""

DEDUCTION_JOURNAL_SQL = f"""
WITH {x.COSTED_CTE},
g AS (
  SELECT element_name, classification_name, attribute6, account, sub_account, object,
         round(sum(CASE WHEN debit_or_credit = 'D' THEN -costed_value ELSE costed_value END), 2) AS amount
  FROM cr
  WHERE action_type = 'C' AND action_payroll_id = $payroll AND coalesce(run_type IN ($run_types), FALSE)
    AND (classification_id IN (28, 30, 31, 32, 36)
         OR (classification_id = 35 AND element_name LIKE 'Adjust%'))
    AND NOT EXISTS (SELECT 1 FROM adj WHERE adj.costing_action_id = cr.assignment_action_id
                    AND adj.element_type_id = cr.element_type_id)
  GROUP BY 1, 2, 3, 4, 5, 6),
legs AS (
  SELECT g.*, 1 AS leg, $earnings_account AS l_account, CAST(NULL AS VARCHAR) AS l_sub,
         $earnings_object AS l_object, CASE WHEN amount > 0 THEN 'D' ELSE 'C' END AS side
  FROM g WHERE amount <> 0
  UNION ALL
  SELECT g.*, 2, CASE WHEN account = '2463000' THEN '2462010' ELSE account END,
         CASE WHEN account = '2463000' THEN NULL ELSE sub_account END, object,
         CASE WHEN amount > 0 THEN 'C' ELSE 'D' END
  FROM g WHERE amount <> 0),
charts AS (SELECT account_nbr, max(chart_cd) AS chart_cd FROM gl_accounts
           WHERE inactive_flag = 'N' GROUP BY 1 HAVING count(*) = 1)
SELECT l.element_name, l.classification_name, l.attribute6, l.account AS ded_account,
       l.sub_account AS ded_sub_account, l.object AS ded_object, l.leg, c.chart_cd AS chart,
       l.l_account AS account, l.l_sub AS sub_account, l.l_object AS object, l.side,
       CAST(abs(l.amount) AS DECIMAL(19,2)) AS amount
FROM legs l JOIN charts c ON c.account_nbr = rpad(coalesce(substr(l.l_account, 1, 7), ' '), 7, ' ')
"""
