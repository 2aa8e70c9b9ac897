"""The payroll journal job: one payroll period into a double-entry ledger journal.

The job unions every section's postings (earnings, cash, deductions,
employer, third party, research leave, net pay) into one postings table,
writes it once, and feeds every output from that written table:

* the fixed-width ledger feed (176, 186 and 194 character lines),
* the three-line reconciliation record (line count and total),
* the research-leave audit rows,
* the posting exceptions (missing fringe or CPP accounts, and so on),
* the control totals per category and the gross-to-net balance check.

Writing the postings first cuts the lineage of the long join plan, so a lost
executor recomputes from the written table, not from the raw extract.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paygl.functions.columns import AMOUNT, fixed_text, minimal_number_text, round_money, zero_filled_amount
from paygl.operators.numbering import numbered
from paygl.operators.posting import TAIL_JOB, TAIL_SHORT, double_entry
from paygl.params import RunParameters
from paygl.plans import extracts as x
from paygl.plans.common import query
from paygl.plans.earnings import coded_earnings, earnings_section, exceptions_of
from paygl.plans.leave import audit_rows, leave_section
from paygl.plans.postings import (
    cash_section,
    deduction_section,
    employer_section,
    net_pay_terms,
    net_section,
    posting_date_value,
    third_party_section,
)
from paygl.sources.scratch import written
from paygl.sources.tables import PayrollTables

SECTION_THIRD_PARTY = 5
SECTION_LEAVE = 6
SECTION_NET = 7


def journal_postings(t: PayrollTables, p: RunParameters) -> tuple[DataFrame, DataFrame]:
    """(postings, exceptions) of one run: every section in the common postings schema.

    The period's costs are summed once for all sections and the earnings coded
    once; both are written, and everything else reads them from there.  So are the
    postings that net pay is made from, which keeps the plans small for the driver.
    """
    t.shared(("branch_sums", p), lambda: written(x.branch_sums(t, p), "branch-sums"))
    coded = t.shared(("coded_earnings", p), lambda: written(coded_earnings(t, p), "coded-earnings"))
    eff = posting_date_value(t, p)
    earn = written(earnings_section(coded, t, p), "earnings-postings")
    ded = written(deduction_section(t, p, eff), "deduction-postings")
    leave_posts, leave_exc = leave_section(t, p)
    net = net_section(net_pay_terms(t, p, earn, ded), t, p, eff)
    postings = (earn.unionByName(cash_section(t, p, eff)).unionByName(ded)
                .unionByName(employer_section(t, p, eff))
                .unionByName(third_party_section(t, p, eff))
                .unionByName(leave_posts).unionByName(net))
    return postings, exceptions_of(coded, p).unionByName(leave_exc)


def stamped_lines(postings: DataFrame, p: RunParameters) -> DataFrame:
    """Journal legs stamped with fiscal year, period, origin and run date, and their feed text."""
    lines = double_entry(postings).withColumns({
        "fiscal_year": F.lit(f"{p.fiscal_year:04d}"),
        "fiscal_period": F.lit(p.fiscal_period),
        "origin": F.lit(p.origin_code),
        "run_date": F.lit(p.run_date),
    })
    return lines.withColumn("line_text", feed_text())


def _tail() -> Column:
    job = F.concat(F.lit(" " * 10), fixed_text(F.col("job_class"), 8), F.lit(" " * 39))
    return (F.when(F.col("tail") == TAIL_JOB, job)
            .when(F.col("tail") == TAIL_SHORT, F.lit(" " * 39))
            .otherwise(F.lit(" " * 49)))


def _field(c: str, width: int) -> Column:
    """Text cut and padded to ``width``; NULL or empty is blanks."""
    return F.rpad(F.coalesce(F.col(c), F.lit(" ")), width, " ")


def feed_text() -> Column:
    """The fixed-width feed line of one journal leg (see the layout in the README)."""
    return F.concat(
        F.col("fiscal_year"), _field("chart", 2), _field("account", 7), _field("sub_account", 5),
        _field("object", 4), F.lit("   AC  "), _field("fiscal_period", 2), F.lit("PAYD"),
        _field("origin", 2), _field("document", 14), F.lit(" " * 5),
        _field("description", 40), zero_filled_amount(F.col("amount")), F.col("side"),
        F.date_format("run_date", "yyyy-MM-dd"), F.date_format("effective_date", "yyyy-MM-dd"),
        _tail())


LINE_ORDER = ("section", "source_key", "step", "leg")


@query
def payroll_journal(t: PayrollTables, p: RunParameters) -> DataFrame:
    """The complete double-entry journal of one payroll period, one row per leg."""
    postings, _ = journal_postings(t, p)
    return stamped_lines(postings, p).select(
        *LINE_ORDER, "category", "fiscal_year", "chart", "account", "sub_account", "object",
        "fiscal_period", "origin", "document", "description", "amount", "side", "run_date",
        "effective_date", "job_class", "line_text")


@query
def journal_feed_file(t: PayrollTables, p: RunParameters) -> DataFrame:
    """The fixed-width ledger feed lines with their length and line number, in writing order."""
    lines = payroll_journal.build(t, p).select(*LINE_ORDER, "line_text", F.length("line_text").alias("line_length"))
    return numbered(lines, [*LINE_ORDER, "line_text"], lambda rows: written(rows, "feed-lines")).orderBy("line_no")


def reconciliation_of(lines: DataFrame) -> DataFrame:
    """Three lines: line count, total of absolute line amounts (minimal text), end marker."""
    agg = lines.agg(F.count(F.lit(1)).alias("n"),
                    F.coalesce(F.sum("amount"), F.lit(0)).cast(AMOUNT).alias("total"))
    texts = F.array(
        F.concat(F.lit("c gl_entry_t "), F.col("n").cast("string"), F.lit(";")),
        F.concat(F.lit("S trn_ldgr_entr_amt "), minimal_number_text(F.col("total")), F.lit(";")),
        F.lit("e 02;"))
    return agg.select(F.posexplode(texts).alias("line_no", "text")).select(
        (F.col("line_no") + 1).cast("int").alias("line_no"), "text")


@query
def journal_reconciliation(t: PayrollTables, p: RunParameters) -> DataFrame:
    """The three-line reconciliation record of the run's journal."""
    return reconciliation_of(payroll_journal.build(t, p))


def control_totals_of(postings: DataFrame, lines: DataFrame, adjustment: DataFrame) -> DataFrame:
    """Count and amount per control category, from postings, lines and the deferred sums.

    Amounts are sums of per-row rounded signed amounts.  Earnings counts
    include zero amounts (every earning is counted); the other categories
    count posted (non-zero) rows.  The printed batch amount counts one leg
    of third-party checks and no leave lines; the reconciliation total
    counts every leg.
    """
    r = round_money(F.col("amount"))
    sec, step, cat = F.col("section"), F.col("step"), F.col("category")
    earning = (sec == 1) & (step == 1)
    nonzero = r != 0

    def total(name: str, count_when: Column, sum_when: Column | None = None,
              value: Column | None = None) -> list[Column]:
        v = r if value is None else value
        s = count_when if sum_when is None else sum_when
        return [F.struct(F.lit(name).alias("category"),
                         F.count(F.when(count_when, 1)).alias("count"),
                         F.coalesce(F.sum(F.when(s, v)), F.lit(0)).cast(AMOUNT).alias("amount"))]

    cats = (
        total("salary", (earning & (cat == "salary")) | ((sec == 2) & nonzero))
        + total("fringe", (sec == 1) & (step == 2) & nonzero)
        + total("cpp", (earning & (cat == "cpp")) | ((sec == 1) & step.isin(3, 4) & nonzero))
        + total("surcharge", earning & (cat == "surcharge"))
        + total("non_payroll", earning & (F.col("rec_type") == "NONPAYROLL"))
        + total("employee_deductions", ((sec == 3) & cat.isin("deduction", "dd") & nonzero)
                | ((sec == SECTION_THIRD_PARTY) & nonzero),
                sum_when=(sec == 3) & (cat == "deduction"))
        + total("cash", (sec == 3) & (cat == "cash") & nonzero)
        + total("employer", (sec == 4) & nonzero)
        + total("third_party", (sec == SECTION_THIRD_PARTY) & nonzero, value=F.abs(r))
        + total("net_pay", sec == SECTION_NET)
        + total("double_included_posted", (sec == 3) & (cat == "dd") & (r > 0))
        + total("double_excluded_posted", (sec == 3) & (cat == "dd") & (r < 0), value=F.abs(r))
    )
    from_postings = postings.agg(F.array(*cats).alias("t")).select(F.explode("t").alias("t")) \
        .select("t.*")
    la = F.col("amount")
    from_lines = lines.agg(F.array(
        F.struct(F.lit("batch").alias("category"), F.count(F.lit(1)).alias("count"),
                 (F.coalesce(F.sum(la), F.lit(0))
                  - F.coalesce(F.sum(F.when((F.col("section") == SECTION_THIRD_PARTY)
                                            & (F.col("leg") == 2), la)), F.lit(0))
                  - F.coalesce(F.sum(F.when(F.col("section") == SECTION_LEAVE, la)), F.lit(0)))
                 .cast(AMOUNT).alias("amount")),
        F.struct(F.lit("reconciliation").alias("category"), F.count(F.lit(1)).alias("count"),
                 F.coalesce(F.sum(la), F.lit(0)).cast(AMOUNT).alias("amount")),
    ).alias("t")).select(F.explode("t").alias("t")).select("t.*")
    deferred = adjustment.select(F.explode(F.array(
        F.struct(F.lit("double_included_deferred").alias("category"),
                 F.lit(0).cast("long").alias("count"),
                 F.col("processed_total").cast(AMOUNT).alias("amount")),
        F.struct(F.lit("double_excluded_deferred").alias("category"),
                 F.lit(0).cast("long").alias("count"),
                 F.col("effective_total").cast(AMOUNT).alias("amount")))).alias("t")).select("t.*")
    return from_postings.unionByName(from_lines).unionByName(deferred)


@query
def journal_control_totals(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Count and amount per control category of the run's journal."""
    postings = written(journal_postings(t, p)[0], "postings")
    lines = double_entry(postings)
    return control_totals_of(postings, lines, x.deferred_net_adjustment.build(t, p))


def balance_check_of(totals: DataFrame) -> DataFrame:
    """Salary - net pay - employee deductions - cash deductions; non-zero is out of balance."""
    def amt(name: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("category") == name, F.col("amount"))), F.lit(0))

    out = totals.agg(amt("salary").alias("salary"), amt("net_pay").alias("net_pay"),
                     amt("employee_deductions").alias("employee_deductions"),
                     amt("cash").alias("cash_deductions"))
    residual = (F.col("salary") - F.col("net_pay") - F.col("employee_deductions")
                - F.col("cash_deductions"))
    return out.select(*[F.col(c).cast(AMOUNT).alias(c) for c in out.columns],
                      residual.cast(AMOUNT).alias("residual"), (residual == 0).alias("balanced"))


@query
def gross_to_net_check(t: PayrollTables, p: RunParameters) -> DataFrame:
    """The run's gross-to-net balance check: one row with the residual and whether it is zero."""
    return balance_check_of(journal_control_totals.build(t, p))


def run_payroll_journal(spark: SparkSession, base: str, out_dir: str,
                        p: RunParameters | None = None, strict: bool = False) -> dict:
    """Run the journal job for one period and publish its outputs below ``out_dir``.

    Every attempt writes into a folder of its own, and one line appended to
    ``published`` at the very end makes it the run's: a failed rerun leaves the
    last good outputs readable through :func:`published`.  Outputs:
    ``postings`` (Parquet, which every other output is made from), ``feed``
    (text, in line order), ``lines`` (Parquet, the same with line numbers),
    ``reconciliation`` (text), ``leave_audit``, ``exceptions``, ``control_totals``
    and ``balance_check`` (Parquet).  With ``strict`` an out-of-balance run fails
    and publishes nothing.  Returns the balance check row.
    """
    p = p or RunParameters()
    t = PayrollTables(spark, base)
    root = out_dir.rstrip("/")
    attempt = f"attempt-{uuid.uuid4().hex}"

    def output(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{root}/{attempt}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{root}/{attempt}/{name}")

    postings, exceptions = journal_postings(t, p)
    postings = output(postings, "postings")
    output(exceptions, "exceptions")
    lines = output(numbered(stamped_lines(postings, p), [*LINE_ORDER, "line_text"], lambda rows: written(rows, "ordered-lines")), "lines")
    totals = output(control_totals_of(postings, lines, x.deferred_net_adjustment.build(t, p)), "control_totals")
    result = output(balance_check_of(totals), "balance_check").first().asDict()
    if strict and not result["balanced"]:
        raise ValueError(f"journal out of balance by {result['residual']}")
    lines.orderBy("line_no").select("line_text").write.text(f"{root}/{attempt}/feed")
    reconciliation_of(lines).orderBy("line_no").select("text").coalesce(1).write.text(f"{root}/{attempt}/reconciliation")
    output(audit_rows(lines.filter(F.col("section") == SECTION_LEAVE), p), "leave_audit")
    spark.createDataFrame([(p.run_id, attempt, time.time_ns())], PUBLISHED).coalesce(1).write.mode("append").json(f"{root}/published")
    return result


PUBLISHED = "run_id long, attempt string, published_at long"


def published(spark: SparkSession, out_dir: str, output: str) -> DataFrame:
    """An output of every run below ``out_dir``, each from its last attempt that came to its end."""
    root = out_dir.rstrip("/")
    last = spark.read.schema(PUBLISHED).json(f"{root}/published").groupBy("run_id").agg(
        F.max_by("attempt", "published_at").alias("attempt"))
    paths = [f"{root}/{r.attempt}/{output}" for r in last.collect()]  # one for each run
    return spark.read.text(paths) if output in ("feed", "reconciliation") else spark.read.parquet(*paths)
