"""Statements over all periods compared with their reference SQL in DuckDB."""

import pytest

from helpers import assert_same_rows, data_dir, duckdb_over
from paygl.plans import statements

CASES = [
    (statements.annual_wage_statements, statements.ANNUAL_WAGE_STATEMENTS_SQL),
    (statements.fringe_recovery, statements.FRINGE_RECOVERY_SQL),
    (statements.year_end_accruals, statements.YEAR_END_ACCRUALS_SQL),
    (statements.pay_without_active_assignment, statements.PAY_WITHOUT_ACTIVE_ASSIGNMENT_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf, fn, sql):
    base = data_dir(sf)
    print(assert_same_rows(fn(spark, base), duckdb_over(base), sql), "rows")
