"""Payroll extracts compared with their reference SQL in DuckDB, over several runs."""

import datetime as dt

import pytest

from helpers import assert_same_rows, data_dir, duckdb_over
from paygl.params import RunParameters, render_sql
from paygl.plans import extracts as x

CASES = [
    (x.regular_deductions, x.REGULAR_DEDUCTIONS_SQL),
    (x.adjusted_deductions, x.ADJUSTED_DEDUCTIONS_SQL),
    (x.tax_arrears_deductions, x.TAX_ARREARS_DEDUCTIONS_SQL),
    (x.third_party_checks, x.THIRD_PARTY_CHECKS_SQL),
    (x.deferred_deductions, x.DEFERRED_DEDUCTIONS_SQL),
    (x.deferred_employer_liabilities, x.DEFERRED_EMPLOYER_LIABILITIES_SQL),
    (x.deferred_net_adjustment, x.DEFERRED_NET_ADJUSTMENT_SQL),
    (x.employer_liabilities, x.EMPLOYER_LIABILITIES_SQL),
    (x.distributed_earnings, x.DISTRIBUTED_EARNINGS_SQL),
    (x.nonpayroll_earnings, x.NONPAYROLL_EARNINGS_SQL),
    (x.cash_payments, x.CASH_PAYMENTS_SQL),
    (x.net_pay_actions, x.NET_PAY_ACTIONS_SQL),
    (x.net_balance_total, x.NET_BALANCE_TOTAL_SQL),
    (x.posting_date, x.POSTING_DATE_SQL),
]

RUNS = {
    "salaried-june-regular": RunParameters(),
    "hourly-march-quickpay": RunParameters(start_date=dt.date(2024, 3, 1),
                                           end_date=dt.date(2024, 3, 31), payroll=22,
                                           run_type="Q"),
    "special-october-regular": RunParameters(start_date=dt.date(2024, 10, 1),
                                             end_date=dt.date(2024, 10, 31), payroll=99),
    "salaried-october-regular": RunParameters(start_date=dt.date(2024, 10, 1),
                                              end_date=dt.date(2024, 10, 31), payroll=21),
}


@pytest.mark.parametrize("run", list(RUNS))
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, run, fn, sql):
    base = data_dir("sf0.01")
    p = RUNS[run]
    assert_same_rows(fn(spark, base, p), duckdb_over(base), render_sql(sql, p))


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, fn, sql):
    base = data_dir("odd")
    assert_same_rows(fn(spark, base), duckdb_over(base), render_sql(sql))


def test_quick_pay_runs_have_no_regular_only_rows(spark):
    base = data_dir("sf0.01")
    p = RUNS["hourly-march-quickpay"]
    for fn in (x.adjusted_deductions, x.cash_payments, x.deferred_deductions,
               x.deferred_employer_liabilities):
        assert fn(spark, base, p).count() == 0
