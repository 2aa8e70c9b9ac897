"""Earnings postings: coding, earnings, fringe, CPP and summer 9/12 lines, and their exceptions.

An earning is either a pre-distributed salary line (split by funding
account before costing) or a costed non-payroll payment.  Coding decides,
per earning, the ledger account, the earnings and fringe objects, the
fringe rate and account, and the summer 9/12 treatment; the posting rules
then project each coded earning into up to four postings:

1. the earning itself, credited to earnings, surcharge or CPP clearing;
2. the fringe charge at the fringe rate, credited to fringe clearing;
3. the CPP assessment on performance pay (only with a configured CPP
   account; otherwise it is reported as an exception);
4. the CPP fringe, the unrounded fringe times the CPP rate.

Everything is a row-wise projection of one coded row, so the postings of an
earning are produced in the task that codes it; the only joins are to the
allocation segments and the ledger accounts, both configuration-sized.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygl.functions.columns import AMOUNT, RATE, round_money
from paygl.operators.matching import fringe_account_lookup, resolved_ledger
from paygl.operators.posting import TAIL_JOB, address, double_entry, posting
from paygl.operators.temporal import covers
from paygl.params import (
    DEFAULT_CHART,
    NINE_MONTH_SALARY_ELEMENT,
    NO_SUB_ACCOUNT,
    PERFORMANCE_PAY_ELEMENT,
    STATE_CLASSIFIED_GROUP,
    SURCHARGE_ELEMENTS,
    RunParameters,
)
from paygl.plans.clearing import Clearing
from paygl.plans.common import (
    assignments_prefixed,
    elements_prefixed,
    in_period,
    query,
    run_type_matches,
)
from paygl.plans.extracts import branch_rows
from paygl.plans.lookups import segment_fields
from paygl.sources.tables import PayrollTables

SECTION_EARNINGS = 1
SALARIED_PAYROLL = 21
CPP_ACCOUNT_PREFIX_REROUTE = ("13019", "130189")  # PPR accounts starting 13019 post to 130189
ASSESSMENT_RATE_CODE = 66  # rate code of the performance-pay assessment

EARNING_COLUMNS = (
    "rec_type", "source_key", "assignment_id", "assignment_number", "full_name",
    "element_name", "job_class", "payroll_id", "people_group_id", "flag_9over12",
    "ledger_account", "ledger_sub_account", "cost_allocation_keyflex_id", "partial_fringe",
    "line_cpp_rate", "effective_date", "amount",
)


def distributed_earning_rows(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Unreversed, unadjusted distribution lines of the period and run type, on the payroll."""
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
    return rows.select(
        F.lit("PRE_GEN").alias("rec_type"),
        F.col("pre_gen_dist_line_id").cast("string").alias("source_key"),
        "assignment_id", F.col("a_assignment_number").alias("assignment_number"),
        F.col("h_full_name").alias("full_name"), F.col("e_element_name").alias("element_name"),
        F.substring("a_job_name", 1, 6).alias("job_class"),
        F.col("a_payroll_id").alias("payroll_id"),
        F.col("a_people_group_id").alias("people_group_id"),
        F.col("a_ass_attribute7").alias("flag_9over12"),
        F.col("gl_account").alias("ledger_account"),
        F.col("gl_sub_account").alias("ledger_sub_account"),
        "cost_allocation_keyflex_id", "partial_fringe",
        F.col("cpp_rate").alias("line_cpp_rate"),
        F.col("distribution_date").alias("effective_date"),
        F.when(F.col("dr_cr_flag") == "D", F.col("distribution_amount"))
        .otherwise(-F.col("distribution_amount")).cast(AMOUNT).alias("amount"))


def nonpayroll_earning_rows(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Costed non-payroll payments as earnings: no ledger override, no partial fringe."""
    none = F.lit(None).cast("string")
    return branch_rows(t, p, "nonpayroll").select(
        F.lit("NONPAYROLL").alias("rec_type"),
        F.col("cost_id").cast("string").alias("source_key"),
        F.col("a_assignment_id").alias("assignment_id"),
        F.col("a_assignment_number").alias("assignment_number"),
        F.col("a_full_name").alias("full_name"), "element_name", "job_class",
        F.col("a_payroll_id").alias("payroll_id"),
        F.col("a_people_group_id").alias("people_group_id"),
        F.col("a_ass_attribute7").alias("flag_9over12"),
        none.alias("ledger_account"), none.alias("ledger_sub_account"),
        "cost_allocation_keyflex_id", F.lit("N").alias("partial_fringe"),
        F.lit(None).cast(RATE).alias("line_cpp_rate"), "effective_date",
        F.col("amount").cast(AMOUNT).alias("amount"))


def coded_earnings(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Code each earning: accounts, objects, fringe rate, fringe account and chart, 9/12 routing.

    * account: the ledger override, else the allocation's account;
    * partial fringe ('Y' with a partial earnings object): objects and rate
      from segments 8, 7 and 6, else from segments 2, 5 and 4;
    * summer 9/12 (nine-month salary flagged 9/12, run ending June-August):
      the earnings object comes from the 9/12 clearing setting and the
      fringe goes to the 9/12 hold account;
    * fringe account and chart from the override or the ledger's fringe
      account; the fringe sub-account is the ledger sub-account only when
      the fringe account is the earning's own, else '-----'.
    """
    earnings = distributed_earning_rows(t, p).unionByName(nonpayroll_earning_rows(t, p))
    seg = segment_fields(t.cost_allocations).withColumnRenamed(
        "cost_allocation_keyflex_id", "s_keyflex").withColumnRenamed("account", "s_account") \
        .withColumnRenamed("object", "s_object").withColumnRenamed("cpp_rate", "s_cpp_rate")
    rows = earnings.join(seg, earnings["cost_allocation_keyflex_id"] == seg["s_keyflex"])
    partial = (F.col("partial_fringe") == "Y") & F.col("partial_earnings_object").isNotNull()
    summer = ((F.col("element_name") == NINE_MONTH_SALARY_ELEMENT)
              & (F.col("flag_9over12") == "Y") & F.lit(p.is_summer))
    obj = F.when(summer, Clearing(t, p).object("nine_twelve")).when(
        partial, F.col("partial_earnings_object")).otherwise(F.col("s_object"))
    fr_rate = F.when(partial, F.col("partial_rate")).otherwise(F.col("fringe_rate"))
    rows = rows.select(
        *EARNING_COLUMNS,
        F.coalesce(F.col("ledger_account"), F.col("s_account")).alias("account"),
        obj.alias("object"),
        F.when(partial, F.col("partial_fringe_object")).otherwise(F.col("fringe_object"))
        .alias("fringe_object"),
        fr_rate.alias("fringe_rate"),
        F.col("fringe_account_override"),
        F.coalesce(F.col("line_cpp_rate"), F.col("s_cpp_rate"), F.lit(0)).cast(RATE)
        .alias("cpp_rate"),
        "cpp_object", "cpp_fringe_object",
        summer.alias("summer_912"),
    )
    rows = fringe_account_lookup(rows, F.broadcast(resolved_ledger(t.gl_accounts)), "account",
                                 "fringe_account_override")
    rows = with_assessment_rate(rows, t)
    staff = (F.when((F.col("payroll_id") == SALARIED_PAYROLL)
                    & (F.col("people_group_id") == STATE_CLASSIFIED_GROUP), F.lit("PPS"))
             .when(F.col("payroll_id") == SALARIED_PAYROLL, F.lit("PPR"))
             .otherwise(F.lit("PPH")))
    return rows.withColumns({
        "chart": F.col("fringe_chart"),
        "fringe_amount": F.col("amount") * F.col("fringe_rate") / 100,
        "fringe_sub_account": F.when(
            F.col("fringe_account") == F.col("account"),
            F.coalesce(F.col("ledger_sub_account"), F.lit(NO_SUB_ACCOUNT)))
        .otherwise(F.lit(NO_SUB_ACCOUNT)),
        "staff_code": staff,
        "credit_branch": F.when(F.col("element_name").isin(*SURCHARGE_ELEMENTS), F.lit("surcharge"))
        .when((F.col("element_name") == PERFORMANCE_PAY_ELEMENT)
              & (F.col("assessment_rate") != 0), F.lit("cpp"))
        .otherwise(F.lit("earnings")),
    })


def with_assessment_rate(rows: DataFrame, t: PayrollTables) -> DataFrame:
    """Attach each earning's largest performance-pay assessment rate on its date (0 when none).

    The rates come from the optional ``assessment_rates`` table
    (assignment_id, rate_code, rate, effective dates), rate code 66.  Only
    zero versus non-zero matters: a non-zero rate routes performance pay to
    CPP clearing.  Without the table every rate is 0.
    """
    rates = t.optional("assessment_rates")
    if rates is None:
        return rows.withColumn("assessment_rate", F.lit(0).cast(RATE))
    # One row for each assignment, so overlapping versions never repeat an earning; a missing bound is open.
    versions = rates.filter((F.col("rate_code") == ASSESSMENT_RATE_CODE) & F.col("rate").isNotNull()).groupBy(
        F.col("assignment_id").alias("_ar_id")).agg(F.collect_set(F.struct(
            F.col("effective_start_date").alias("start"), F.col("effective_end_date").alias("end"), "rate")).alias("_ar"))
    out = rows.join(versions, rows["assignment_id"] == versions["_ar_id"], "left")
    date = F.col("effective_date")
    valid = F.filter("_ar", lambda v: (F.coalesce(v["start"], date) <= date) & (F.coalesce(v["end"], date) >= date))
    rate = F.array_max(F.transform(valid, lambda v: v["rate"]))
    return out.withColumn("assessment_rate", F.coalesce(rate, F.lit(0)).cast(RATE)).drop("_ar_id", "_ar")


@query
def earnings_coding(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Each earning's account, objects, fringe rate, fringe account, chart and 9/12 treatment."""
    return coded_earnings(t, p).select(
        "rec_type", "source_key", "assignment_number", "full_name", "element_name", "job_class",
        "effective_date", "amount", "chart", "account", "ledger_sub_account", "object",
        "fringe_rate", "fringe_object", "fringe_account", "fringe_sub_account",
        F.col("fringe_found"), "cpp_rate", "cpp_object", "cpp_fringe_object", "staff_code",
        "summer_912", "credit_branch")


def _clearing(clr: Clearing, name: str) -> Column:
    return address(DEFAULT_CHART, clr.account(name), None, clr.object(name), F.col("assignment_number"), TAIL_JOB)


def _branch_clearing(clr: Clearing) -> Column:
    """Surcharge, CPP or earnings clearing, as the earning's credit branch says."""
    branch = F.col("credit_branch")

    def pick(part) -> Column:
        return F.when(branch == "surcharge", part("surcharge")).when(branch == "cpp", part("cpp")).otherwise(part("earnings"))

    return address(DEFAULT_CHART, pick(clr.account), None, pick(clr.object), F.col("assignment_number"), TAIL_JOB)


def earning_postings(coded: DataFrame, t: PayrollTables, p: RunParameters) -> DataFrame:
    """The earning itself: debit its account, ledger sub-account and object; credit clearing."""
    debit = address(F.col("chart"), F.col("account"), F.col("ledger_sub_account"),
                    F.col("object"), F.col("assignment_number"), TAIL_JOB)
    credit = _branch_clearing(Clearing(t, p))
    category = F.when(F.col("credit_branch") == "earnings", F.lit("salary")).otherwise(
        F.col("credit_branch"))
    return coded.select(*posting(SECTION_EARNINGS, F.col("source_key"), 1, category, debit,
                                 credit, F.col("full_name"), F.col("amount"),
                                 F.col("effective_date"), F.col("job_class"),
                                 rec_type=F.col("rec_type"), element_name=F.col("element_name")))


def fringe_postings_of(coded: DataFrame, t: PayrollTables, p: RunParameters) -> DataFrame:
    """Fringe charge of each earning: summer 9/12 to the hold account, else the fringe account."""
    clr = Clearing(t, p)
    summer = F.col("summer_912")
    debit = address(
        F.col("chart"),
        F.when(summer, clr.account("nine_twelve_hold")).otherwise(F.col("fringe_account")),
        F.when(summer, F.lit(None).cast("string")).otherwise(F.col("fringe_sub_account")),
        F.when(summer, clr.object("nine_twelve_hold")).otherwise(F.col("fringe_object")),
        F.col("assignment_number"), TAIL_JOB)
    credit = _clearing(clr, "fringe")
    rows = coded.filter(F.coalesce(F.col("fringe_amount"), F.lit(0)) != 0).filter(
        summer | F.col("fringe_account").isNotNull())
    return rows.select(*posting(SECTION_EARNINGS, F.col("source_key"), 2, "fringe", debit, credit,
                                F.col("full_name"), round_money(F.col("fringe_amount")),
                                F.col("effective_date"), F.col("job_class"),
                                rec_type=F.col("rec_type"), element_name=F.col("element_name")))


def cpp_amount(c_rate: Column, base: Column) -> Column:
    """round(rate * base / 100) to cents."""
    return round_money(c_rate * base / 100)


def cpp_postings_of(coded: DataFrame, t: PayrollTables, p: RunParameters) -> DataFrame:
    """CPP assessment postings; empty unless a CPP account is configured."""
    if p.cpp_account is None:
        return coded.limit(0).select(*posting(
            SECTION_EARNINGS, F.col("source_key"), 3, "cpp", F.lit(None), F.lit(None),
            F.col("full_name"), F.col("amount"), F.col("effective_date")))
    clr = Clearing(t, p)
    acct = F.lit(p.cpp_account)
    prefix, reroute = CPP_ACCOUNT_PREFIX_REROUTE
    acct = F.when((F.col("staff_code") == "PPR") & acct.startswith(prefix),
                  F.lit(reroute)).otherwise(acct)
    obj = F.when(F.col("staff_code") == "PPR", F.col("object")).otherwise(F.col("cpp_object"))
    debit = address(F.col("chart"), acct, None, obj, F.col("assignment_number"), TAIL_JOB)
    credit = _clearing(clr, "cpp")
    amt = cpp_amount(F.col("cpp_rate"), F.col("amount"))
    rows = coded.filter(F.coalesce(amt, F.lit(0)) != 0)
    return rows.select(*posting(SECTION_EARNINGS, F.col("source_key"), 3, "cpp", debit, credit,
                                F.col("full_name"), amt, F.col("effective_date"),
                                F.col("job_class"), rec_type=F.col("rec_type"),
                                element_name=F.col("element_name")))


def cpp_fringe_postings_of(coded: DataFrame, t: PayrollTables, p: RunParameters) -> DataFrame:
    """CPP fringe: round(unrounded fringe * CPP rate / 100) to the fringe account."""
    clr = Clearing(t, p)
    obj = F.when(F.col("staff_code") == "PPR", F.col("fringe_object")).otherwise(
        F.col("cpp_fringe_object"))
    debit = address(F.col("chart"), F.col("fringe_account"), F.col("fringe_sub_account"), obj,
                    F.col("assignment_number"), TAIL_JOB)
    credit = _clearing(clr, "fringe")
    amt = cpp_amount(F.col("cpp_rate"), F.col("fringe_amount"))
    rows = coded.filter((F.coalesce(amt, F.lit(0)) != 0) & F.col("fringe_account").isNotNull())
    return rows.select(*posting(SECTION_EARNINGS, F.col("source_key"), 4, "cpp", debit, credit,
                                F.col("full_name"), amt, F.col("effective_date"),
                                F.col("job_class"), rec_type=F.col("rec_type"),
                                element_name=F.col("element_name")))


def earnings_section(coded: DataFrame, t: PayrollTables, p: RunParameters) -> DataFrame:
    """All postings of the earnings section, in the common postings schema."""
    return (earning_postings(coded, t, p).unionByName(fringe_postings_of(coded, t, p))
            .unionByName(cpp_postings_of(coded, t, p)).unionByName(cpp_fringe_postings_of(coded, t, p)))


def exceptions_of(coded: DataFrame, p: RunParameters) -> DataFrame:
    """Earnings whose fringe or CPP charge has no ledger account.

    'No Fringe Account' for a non-zero fringe (outside summer 9/12) or CPP
    fringe with no fringe account, showing the fringe amount; 'No CPP
    Account' for every non-zero CPP assessment when no CPP account is
    configured; 'Ambiguous Ledger Account' when the ledger holds conflicting
    copies of the account looked up, which were resolved to one.
    """
    fringe = F.coalesce(F.col("fringe_amount"), F.lit(0))
    cpp = F.coalesce(cpp_amount(F.col("cpp_rate"), F.col("amount")), F.lit(0))
    cpp_fr = F.coalesce(cpp_amount(F.col("cpp_rate"), F.col("fringe_amount")), F.lit(0))
    no_fringe_acct = F.col("fringe_account").isNull()
    reasons = F.array(
        F.when(F.col("fringe_ambiguous"),
               F.struct(F.lit("Ambiguous Ledger Account").alias("reason"),
                        F.lit(1).alias("step"), F.col("amount").cast("decimal(38,6)").alias("value"))),
        F.when((fringe != 0) & ~F.col("summer_912") & no_fringe_acct,
               F.struct(F.lit("No Fringe Account").alias("reason"),
                        F.lit(2).alias("step"), F.col("fringe_amount").cast("decimal(38,6)").alias("value"))),
        F.when(F.lit(p.cpp_account is None) & (cpp != 0),
               F.struct(F.lit("No CPP Account").alias("reason"), F.lit(3).alias("step"),
                        cpp.cast("decimal(38,6)").alias("value"))),
        F.when((cpp_fr != 0) & no_fringe_acct,
               F.struct(F.lit("No Fringe Account").alias("reason"), F.lit(4).alias("step"),
                        F.col("fringe_amount").cast("decimal(38,6)").alias("value"))),
    )
    rows = coded.select("*", F.explode(reasons).alias("x")).filter(F.col("x").isNotNull())
    return rows.select(
        F.col("x.reason").alias("reason"), "rec_type", "source_key",
        F.col("x.step").cast("int").alias("step"), "account", "assignment_number",
        F.col("full_name").alias("name"), "element_name",
        F.col("x.value").cast("decimal(38,6)").alias("amount"))


@query
def posting_exceptions(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Earnings whose fringe or CPP charge has no ledger account."""
    return exceptions_of(coded_earnings(t, p), p)


def _lines(postings: DataFrame) -> DataFrame:
    return double_entry(postings)


@query
def earnings_postings(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Journal legs of each earning against earnings, surcharge or CPP clearing."""
    return _lines(earning_postings(coded_earnings(t, p), t, p))


@query
def fringe_postings(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Journal legs of the fringe charge on each earning."""
    return _lines(fringe_postings_of(coded_earnings(t, p), t, p))


@query
def cpp_assessment(t: PayrollTables, p: RunParameters) -> DataFrame:
    """CPP assessment on each earning by staff code, with its posting status.

    The assessment only posts when a CPP account is configured; otherwise
    every non-zero assessment is an exception.
    """
    coded = coded_earnings(t, p)
    amt = cpp_amount(F.col("cpp_rate"), F.col("amount"))
    return coded.filter(F.coalesce(amt, F.lit(0)) != 0).select(
        "rec_type", "source_key", "assignment_number", "full_name", "element_name",
        "staff_code", "cpp_rate", amt.alias("cpp_amount"),
        F.lit(p.cpp_account).cast("string").alias("cpp_account"),
        F.lit(p.cpp_account is not None).alias("posted"))


@query
def cpp_fringe_postings(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Journal legs of the CPP fringe on each earning."""
    return _lines(cpp_fringe_postings_of(coded_earnings(t, p), t, p))


@query
def summer_nine_twelve_postings(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Journal legs of summer 9/12 earnings (9/12 object) and their fringe (hold account)."""
    coded = coded_earnings(t, p).filter(F.col("summer_912"))
    return _lines(earning_postings(coded, t, p).unionByName(fringe_postings_of(coded, t, p)))
