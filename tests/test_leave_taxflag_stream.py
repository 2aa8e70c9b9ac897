"""Research leave, the tax-flag job and streaming totals: reference SQL and properties."""

import csv
import datetime as dt
import decimal
import glob
import os

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, data_dir, duckdb_over
from paygl.params import RunParameters, render_sql
from paygl.plans import leave, taxflag
from paygl.sources.tables import PayrollTables

D = decimal.Decimal

LEAVE_CASES = [
    (leave.leave_entries, leave.LEAVE_ENTRIES_SQL),
    (leave.monthly_funding_shares, leave.MONTHLY_FUNDING_SHARES_SQL),
]
TAX_CASES = [
    (taxflag.medicare_exempt_candidates, taxflag.MEDICARE_EXEMPT_CANDIDATES_SQL),
    (taxflag.tax_flag_job, taxflag.TAX_FLAG_JOB_SQL),
    (taxflag.medicare_flag_report, taxflag.MEDICARE_FLAG_REPORT_SQL),
    (taxflag.medicare_flag_history, taxflag.MEDICARE_FLAG_HISTORY_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("fn,sql", LEAVE_CASES + TAX_CASES,
                         ids=[c[0].__name__ for c in LEAVE_CASES + TAX_CASES])
def test_matches_reference_sql(spark, sf, fn, sql):
    base = data_dir(sf)
    assert_same_rows(fn(spark, base), duckdb_over(base), render_sql(sql))


def test_funding_shares_sum_to_one(spark):
    shares = leave.monthly_funding_shares(spark, data_dir("sf0.01"))
    sums = shares.filter(F.col("share").isNotNull()).groupBy("assignment_id", "month").agg(
        F.sum("share").alias("s"))
    assert sums.filter(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def _brute_force_leave(rows):
    """Leave amounts recomputed one entry at a time with Python decimals."""
    by_entry = {}
    for r in rows:
        by_entry.setdefault((r["run_result_id"], r["leave_account"], r["salary"]), []).append(r)
    out = {}
    for entry, lines in by_entry.items():
        total = sum(line["distribution_amount"] for line in lines)
        for line in lines:
            hours = 1560 if "9" in line["salary_name"] else 2080
            amount = line["distribution_amount"] / total * (line["salary"] / hours) * line["hours"]
            out[(entry, line["pre_gen_dist_line_id"])] = amount.quantize(
                D("0.01"), rounding=decimal.ROUND_HALF_UP)
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_leave_amounts_match_brute_force(spark, sf):
    base = data_dir(sf)
    p = RunParameters(start_date=dt.date(2024, 3, 1), end_date=dt.date(2024, 3, 31))
    rows = leave.leave_salary_distribution(spark, base, p).collect()
    expected = _brute_force_leave(rows)
    alloc = leave.allocated_leave(PayrollTables(spark, base), p).collect()
    assert alloc
    for r in alloc:
        key = ((r["run_result_id"], r["leave_account"], r["salary"]), r["pre_gen_dist_line_id"])
        assert r["leave_amount"] == expected[key], key


def test_leave_audit_has_both_legs(spark):
    audit = leave.leave_audit_rows(spark, data_dir("sf0.01")).collect()
    assert audit and len(audit) % 2 == 0
    credit_subs = {r["sub_account"] for r in audit if r["side"] in ("C", "D")}
    assert "    " in credit_subs


def test_rerun_on_new_history_updates_nothing(spark, scratch_dir):
    base = data_dir("sf0.1")
    out = os.path.join(scratch_dir, "taxflag-run")
    n = taxflag.run_tax_flag_job(spark, base, out)
    first = taxflag.tax_flag_job(spark, base).toPandas()
    assert n == len(first) and (first["reason"].isna()).any()
    rerun = os.path.join(scratch_dir, "taxflag-rerun-input")
    os.makedirs(rerun)
    for name in ("assignments", "tax_rules"):
        src = f"{out}/tax_rules" if name == "tax_rules" else f"{base}/assignments.parquet"
        spark.read.parquet(src).write.parquet(f"{rerun}/{name}.parquet")
    again = taxflag.tax_flag_job(spark, rerun).toPandas()
    assert again["reason"].notna().all()


def test_updates_keep_each_rules_coverage(spark):
    base = data_dir("sf0.1")
    hist = taxflag.medicare_flag_history(spark, base)
    changed = [r[0] for r in hist.filter("changed").select("emp_fed_tax_rule_id").distinct().collect()]
    assert changed

    def days(df):
        return {r[0]: r[1] for r in df.filter(F.col("emp_fed_tax_rule_id").isin(changed))
                .groupBy("emp_fed_tax_rule_id")
                .agg(F.sum(F.datediff("effective_end_date", "effective_start_date") + 1))
                .collect()}

    before = spark.read.parquet(f"{base}/tax_rules.parquet")
    assert days(hist) == days(before)


def test_quoted_csv_report(spark, scratch_dir):
    # made-up report rows; one name carries a quote to check escaping
    df = spark.createDataFrame(
        [('Doe, "Jo" Ann', "100-1", dt.date(2020, 1, 1), dt.date(2024, 5, 1), "x; ")],
        "full_name string, assignment_number string, fed_tax_start_date date, "
        "asg_start_date date, comment string")
    path = os.path.join(scratch_dir, "csv-report")
    assert taxflag.write_quoted_csv(df, path, taxflag.REPORT_HEADER) == 1
    text = "".join(open(f).read() for f in sorted(glob.glob(f"{path}/part-*"))).splitlines()
    assert text[0] == '"Full Name","Asg #","Original Fed Tax Start Date","Asg Start Date","Comments"'
    assert text[1] == '"Doe, ""Jo"" Ann","100-1","2020-01-01","2024-05-01","x; "'
    assert list(csv.reader(text[1:]))[0][0] == 'Doe, "Jo" Ann'
    empty = os.path.join(scratch_dir, "csv-empty")
    assert taxflag.write_quoted_csv(df.limit(0), empty, taxflag.REPORT_HEADER) == 0
    assert all(open(f).read() == "" for f in glob.glob(f"{empty}/part-*"))
