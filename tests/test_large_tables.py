"""Tables that grow with the payroll never pass through the driver, however small their files are."""

from decimal import Decimal as D

import pytest

from helpers import broadcast_tables
from paygl.params import RunParameters
from paygl.plans import extracts, history, journal, postings, statements
from paygl.sources.tables import PayrollTables
from test_worked_period import TABLES, folder_of

GROWING = {"assignments", "costs", "run_results"}


@pytest.fixture(scope="module")
def base():
    return folder_of(TABLES)


def test_cash_postings_merge_large_tables(spark, base):
    found = postings.cash_postings(spark, base)
    assert not broadcast_tables(found) & GROWING
    assert [(r.assignment_number, r.element_name, r.source_account, r.debit_object, r.amount) for r in found.collect()] == [
        ("200-1", "Bus Pass", "2463000", "2201", D(15))]


def test_journal_sums_merge_large_tables(spark, base):
    sums = extracts.branch_sums(PayrollTables(spark, base), RunParameters())
    assert not broadcast_tables(sums) & GROWING


def test_balance_check_reads_written_postings(spark, base):
    found = journal.gross_to_net_check(spark, base)
    scans = [path.rsplit("/", 1)[-1] for path in found.inputFiles()]
    assert not {f"{name}.parquet" for name in ("costs", "run_results", "distribution_lines", "gl_accounts")} & set(scans)
    assert [r.balanced for r in found.collect()] == [False]


def test_wage_statements_merge_large_tables(spark, base):
    found = statements.annual_wage_statements(spark, base)
    assert not broadcast_tables(found) & (GROWING | {"pay_actions"})
    assert [(r.person_id, r.year, r.pre_tax, r.other_deductions, r.reimbursements, r.net) for r in found.collect()] == [
        (2, 2024, D(60), D(40), D(80), D(-20))]


def test_element_versions_merge_large_tables(spark, base):
    found = history.element_versions_on_cost_date(spark, base)
    assert not broadcast_tables(found) & (GROWING | {"pay_actions"})
    assert {(r.cost_id, r.element_name) for r in found.collect()} == {
        (1, "Health Plan"), (2, "Garnishment"), (3, "Pension ER"), (4, "Moving Allowance"), (5, "Bus Pass")}
