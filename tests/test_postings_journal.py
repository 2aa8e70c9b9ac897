"""Posting rules, double entry and the journal job: reference SQL and ledger properties."""

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, data_dir, duckdb_over
from paygl.functions.columns import minimal_number_text, zero_filled_amount
from paygl.operators.posting import TAIL_JOB, TAIL_SHORT, TAIL_SUMMARY, address, double_entry, posting
from paygl.operators.matching import strict_chart_lookup
from paygl.params import RunParameters, render_sql
from paygl.plans import journal, postings

D = decimal.Decimal

CASES = [
    (postings.cash_postings, postings.CASH_POSTINGS_SQL),
    (postings.third_party_postings, postings.THIRD_PARTY_POSTINGS_SQL),
    (postings.deduction_journal, postings.DEDUCTION_JOURNAL_SQL),
]

RUNS = {
    "salaried-july-regular": RunParameters(),
    "hourly-march-quickpay": RunParameters(start_date=dt.date(2024, 3, 1),
                                           end_date=dt.date(2024, 3, 31), payroll=22,
                                           run_type="Q"),
}


@pytest.mark.parametrize("run", list(RUNS))
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_postings_match_reference_sql(spark, run, fn, sql):
    base = data_dir("sf0.01")
    p = RUNS[run]
    assert_same_rows(fn(spark, base, p), duckdb_over(base), render_sql(sql, p))


@pytest.fixture(scope="module")
def journal_lines(spark):
    return journal.payroll_journal(spark, data_dir("sf0.01")).cache()


def test_every_posting_balances(journal_lines):
    legs = journal_lines.groupBy("section", "source_key", "step").agg(
        F.count("*").alias("n"),
        F.sum(F.when(F.col("side") == "D", F.col("amount")).otherwise(-F.col("amount"))).alias("net"),
        F.countDistinct("side").alias("sides"))
    bad = legs.filter((F.col("n") % 2 != 0) | (F.col("net") != 0) | (F.col("sides") != 2))
    assert bad.count() == 0
    totals = journal_lines.groupBy("side").agg(F.sum("amount").alias("t")).collect()
    by_side = {r["side"]: r["t"] for r in totals}
    assert by_side["D"] == by_side["C"]


def test_every_section_posts(journal_lines):
    sections = {r["section"] for r in journal_lines.select("section").distinct().collect()}
    assert {1, 2, 3, 4, 5, 6, 7} <= sections


def test_feed_lines_have_the_three_layouts(journal_lines):
    lengths = journal_lines.select(F.length("line_text").alias("n"), "document", "section")
    got = {r["n"] for r in lengths.select("n").distinct().collect()}
    assert got <= {176, 186, 194}
    tpc = lengths.filter(F.col("document") == "PAYROLL-TPC").select("n").distinct().collect()
    assert [r["n"] for r in tpc] == [176]
    earn = lengths.filter(F.col("section") == 1).select("n").distinct().collect()
    assert [r["n"] for r in earn] == [194]


def test_feed_line_fields(journal_lines):
    row = journal_lines.filter(F.col("section") == 3).first()
    text = row["line_text"]
    assert text[0:4] == "2024"
    assert text[22:29] == "   AC  "
    assert text[29:31] == "13"
    assert text[31:35] == "PAYD"
    assert text[35:37] == "P4"
    assert text[37:51] == "PAYROLL-DEDUCT"
    assert D(text[96:116]) == row["amount"]
    assert text[116] == row["side"]
    assert text[117:127] == "2024-07-31"


def test_reconciliation_counts_every_leg(spark, journal_lines):
    rec = journal.reconciliation_of(journal_lines).orderBy("line_no").collect()
    n = journal_lines.count()
    total = journal_lines.agg(F.sum("amount")).first()[0]
    assert rec[0]["text"] == f"c gl_entry_t {n};"
    assert rec[1]["text"].startswith("S trn_ldgr_entr_amt ")
    assert D(rec[1]["text"].split(" ")[2].rstrip(";")) == total
    assert rec[2]["text"] == "e 02;"


def test_balance_check_is_one_row(spark):
    rows = journal.gross_to_net_check(spark, data_dir("sf0.01")).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["residual"] == r["salary"] - r["net_pay"] - r["employee_deductions"] - r["cash_deductions"]


def test_negative_amount_swaps_sides_not_addresses(spark):
    df = spark.createDataFrame([(1, D("12.345")), (2, D("-7.50")), (3, D("0.004"))],
                               "k int, amount decimal(19,3)")
    posts = df.select(*posting(3, F.col("k"), 1, "test",
                               address("CO", "1111111", None, "1000", "DOC", TAIL_SUMMARY),
                               address("CO", "2222222", None, "2000", "DOC", TAIL_SUMMARY),
                               F.lit("x"), F.col("amount"), F.lit(dt.date(2024, 1, 31))))
    lines = {(r["source_key"], r["leg"]): (r["account"], r["side"], r["amount"])
             for r in double_entry(posts).collect()}
    assert lines[("1", 1)] == ("1111111", "D", D("12.35"))
    assert lines[("1", 2)] == ("2222222", "C", D("12.35"))
    assert lines[("2", 1)] == ("1111111", "C", D("7.50"))
    assert lines[("2", 2)] == ("2222222", "D", D("7.50"))
    assert ("3", 1) not in lines


def test_money_text(spark):
    df = spark.createDataFrame([(D("100.00"),), (D("100.50"),), (D("0.50"),), (D("-0.50"),),
                                (D("0.00"),), (D("1234.5"),)], "v decimal(19,2)")
    out = [tuple(r) for r in df.select(minimal_number_text(F.col("v")),
                                       zero_filled_amount(F.col("v"))).collect()]
    assert [o[0] for o in out] == ["100", "100.5", ".5", "-.5", "0", "1234.5"]
    assert out[5][1] == "00000000000001234.50"
    assert all(len(o[1]) == 20 for o in out)


def test_strict_chart_lookup_fails_without_one_active_row(spark):
    # made-up ledger: account 7000001 has two active rows, 7000002 none
    gl = spark.createDataFrame(
        [("7000001", "CO", None, "N"), ("7000001", "MB", None, "N"), ("7000002", "CO", None, "Y"),
         ("7000003", "CO", None, "N")],
        "account_nbr string, chart_cd string, fringe_account_nbr string, inactive_flag string")
    ok = spark.createDataFrame([("7000003",)], "acct string")
    assert strict_chart_lookup(ok, gl, "acct", "chart").first()["chart"] == "CO"
    for acct in ("7000001", "7000002", "7999999"):
        rows = spark.createDataFrame([(acct,)], "acct string")
        with pytest.raises(Exception, match="active ledger rows"):
            strict_chart_lookup(rows, gl, "acct", "chart").collect()


def test_journal_job_writes_every_output_and_reruns(spark, scratch_dir):
    out = os.path.join(scratch_dir, "journal-run")
    first = journal.run_payroll_journal(spark, data_dir("sf0.01"), out)
    audit_1 = journal.published(spark, out, "leave_audit").count()
    second = journal.run_payroll_journal(spark, data_dir("sf0.01"), out)
    assert first == second
    assert journal.published(spark, out, "leave_audit").count() == audit_1 > 0
    feed = journal.published(spark, out, "feed")
    assert feed.count() == journal.published(spark, out, "postings").filter(
        F.round("amount", 2) != 0).count() * 2
    rec = [r["value"] for r in journal.published(spark, out, "reconciliation").collect()]
    assert rec[0] == f"c gl_entry_t {feed.count()};" and rec[2] == "e 02;"
