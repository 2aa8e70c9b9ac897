"""Reviews around a journal run compared with their reference SQL in DuckDB."""

import pytest

from helpers import assert_same_rows, data_dir, duckdb_over
from paygl.params import render_sql
from paygl.plans import review

CASES = [
    (review.funding_account_labor_cost, review.FUNDING_ACCOUNT_LABOR_COST_SQL),
    (review.journal_preflight, review.JOURNAL_PREFLIGHT_SQL),
    (review.never_posted_earnings, review.NEVER_POSTED_EARNINGS_SQL),
    (review.uncosted_run_actions, review.UNCOSTED_RUN_ACTIONS_SQL),
    (review.medicare_withholding_audit, review.MEDICARE_WITHHOLDING_AUDIT_SQL),
    (review.net_pay_month_changes, review.NET_PAY_MONTH_CHANGES_SQL),
    (review.clearing_accounts_by_period, review.CLEARING_ACCOUNTS_BY_PERIOD_SQL),
    (review.leave_pay_periods, review.LEAVE_PAY_PERIODS_SQL),
    (review.performance_pay_assessments, review.PERFORMANCE_PAY_ASSESSMENTS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf, fn, sql):
    base = data_dir(sf)
    assert_same_rows(fn(spark, base), duckdb_over(base), render_sql(sql))
