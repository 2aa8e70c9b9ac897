"""One payroll period worked out by hand: every journal line, exception and total of a small made-up organisation.

All people, accounts and amounts are made up for the test.
"""

import datetime as dt
import os
import tempfile
from collections import Counter
from decimal import Decimal as D

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from paygl.params import RunParameters
from paygl.plans import earnings, journal, leave
from paygl.sources.tables import SCHEMAS

FIRST, LAST = dt.date(2000, 1, 1), dt.date(4712, 12, 31)
JULY = dt.date(2024, 7, 31)


def dated(start=FIRST, end=LAST, **row):
    return {"effective_start_date": start, "effective_end_date": end} | row


def person(key, number, name, payroll=21, **more):
    return dated(assignment_id=key, person_id=key, assignment_number=number, full_name=name, payroll_id=payroll, job_name="1105AX Staff",
                 organization_id=7, active_flag="Y", assignment_status_type_id=1, **more)


def element(key, name, kind, kind_name="Earnings", paid_to="N", sets=()):
    return dated(element_type_id=key, element_name=name, classification_id=kind, classification_name=kind_name,
                 third_party_pay_only_flag=paid_to, element_set_names=list(sets))


def line(key, who, kind, amount, funding, date=JULY, **more):
    return {"pre_gen_dist_line_id": key, "assignment_id": who, "element_type_id": kind, "distribution_date": date, "header_effective_date": date,
            "distribution_amount": D(amount), "dr_cr_flag": "D", "cost_allocation_keyflex_id": funding, "payroll_run_type": "R",
            "adjustment": "N"} | more


def funding(key, account, obj, **segments):
    return {"cost_allocation_keyflex_id": key, "segment1": account, "segment2": obj} | segments


def cost(key, result, address, amount, side):
    return {"cost_id": key, "assignment_action_id": 200, "run_result_id": result, "cost_allocation_keyflex_id": address,
            "balance_or_cost": "C", "debit_or_credit": side, "costed_value": D(amount)}


def result(key, action, kind, **more):
    return {"run_result_id": key, "assignment_action_id": action, "element_type_id": kind, "status": "P", "input_names": [],
            "input_values": []} | more


def action(key, who, kind, payroll=21, **more):
    return {"assignment_action_id": key, "payroll_action_id": key, "assignment_id": who, "payroll_id": payroll, "action_type": kind,
            "action_status": "C", "effective_date": JULY, "run_type": "R", "locked_action_ids": []} | more


LEAVE = {"input_names": ["Hours", "Date", "Reason"], "input_values": ["8", "2024/07/10 00:00:00", "study"]}

TABLES = {
    "assignments": [person(1, "100-1", "Doe, Ann", ass_attribute7="Y", people_group_id=31), person(2, "200-1", "Roe, Bob", people_group_id=10),
                    person(3, "300-1", "Poe, Cyd", payroll=22)],
    "elements": [element(1, "Regular Salary 9 Month", 1), element(2, "Regular Salary 12 Month", 1, sets=["Research Leave Salary Elements"]),
                 element(3, "Surcharge Work Study", 1), element(4, "Performance Pay Norecover", 2),
                 element(5, "Moving Allowance", 35, "Non-payroll Payments"), element(6, "Health Plan", 30, "Pre-Tax Deductions"),
                 element(7, "Garnishment", 28, "Involuntary Deductions", paid_to="Y"), element(8, "Pension ER", 33, "Employer Liabilities"),
                 element(9, "Research Leave", 1), element(10, "Bus Pass", 32, "Voluntary Deductions")],
    "distribution_lines": [
        line(1, 1, 1, 1000, 10), line(2, 2, 2, 500, 11, gl_account="5200002", gl_sub_account="SUB01", partial_fringe="Y"),
        line(3, 2, 3, 100, 13), line(4, 1, 4, 200, 12), line(5, 2, 2, 999, 11, reversal_entry_flag="Y"),
        line(6, 2, 2, 10, 11, dt.date(2024, 6, 30)), line(7, 2, 2, 10, 11, dt.date(2023, 12, 31)),
        line(8, 3, 2, 70, 11, dt.date(2024, 6, 20)), line(9, 3, 2, 30, 11, dt.date(2024, 7, 20))],
    "cost_allocations": [
        funding(10, "5100001", "6101", segment4="20", segment5="6201"),
        funding(11, "5200002", "6104", segment4="25", segment5="6204", segment6="10", segment7="6205", segment8="6105"),
        funding(12, "5300003", "6107", segment4=" 20 ", segment5="6207", segment9="6301", segment10="5", segment11="6302"),
        funding(13, "5100001", "6110"), funding(20, "2400001", "2101"), funding(21, "2463000", "2102"), funding(22, "2400002", "2103"),
        funding(23, "5100001", "6210"), funding(24, "2400003", "2104"), funding(30, "5900009", "6999")],
    "gl_accounts": [{"account_nbr": a, "chart_cd": c, "fringe_account_nbr": f, "inactive_flag": "N"} for a, c, f in (
        ("5100001", "CO", "0000000"), ("5200002", "FC", "5209999"), ("2462010", "CO", None), ("2400001", "CO", None), ("2400002", "CO", None))],
    "settings": [dated(dt.date(2024, 1, 1), end, global_name=n, global_value=v) for n, v, end in (
        ("KFS_EARNINGS_ACCOUNT", "24620101620", LAST), ("KFS_SURCHARGE_ACCOUNT", "24620301630", LAST), ("KFS_CPP_ACCOUNT", "24620401620", LAST),
        ("KFS_912_ACCOUNT", "24620502401", LAST), ("KFS_912_HOLD_ACCOUNT", "24620602402", LAST),
        ("KFS_FRINGE_ACCOUNT", "24620201630", dt.date(2024, 6, 30)))]
    + [dated(dt.date(2024, 7, 1), global_name="KFS_FRINGE_ACCOUNT", global_value="24620201640")],
    "assessment_rates": [dated(assignment_id=1, rate_code=66, rate=D(3))],
    "pay_actions": [action(100, 2, "R", date_earned=JULY, net_balance=D(300)), action(150, 2, "B", run_type=None),
                    action(200, 2, "C", locked_action_ids=[100, 150]), action(300, 3, "R", 22, date_earned=JULY)],
    "run_results": [result(1, 100, 6), result(2, 100, 7), result(3, 100, 8), result(4, 100, 5), result(5, 100, 10), result(6, 150, 10),
                    result(7, 100, 9, **LEAVE), result(8, 300, 9, **LEAVE)],
    "costs": [cost(1, 1, 20, 60, "C"), cost(2, 2, 22, 25, "C"), cost(3, 3, 23, 30, "D"), cost(4, 4, 13, 80, "D"), cost(5, 5, 21, 15, "C")],
    "element_links": [dated(element_link_id=1, element_type_id=8, cost_allocation_keyflex_id=23, balancing_keyflex_id=24, link_to_all_payrolls_flag="Y"),
                      dated(element_link_id=2, element_type_id=9, cost_allocation_keyflex_id=30, organization_id=7, link_to_all_payrolls_flag="Y")],
    "salary_changes": [{"assignment_id": i, "change_date": d, "proposed_salary_n": D(s), "approved": "Y"}
                       for i in (2, 3) for d, s in ((dt.date(2023, 1, 1), 10400), (dt.date(2024, 1, 1), 41600), (dt.date(2024, 8, 1), 99999))],
    "pay_periods": [{"payroll_id": 21, "start_date": dt.date(2024, 7, 1), "end_date": JULY},
                    {"payroll_id": 22, "start_date": dt.date(2024, 6, 16), "end_date": dt.date(2024, 7, 15)},
                    {"payroll_id": 22, "start_date": dt.date(2024, 7, 16), "end_date": dt.date(2024, 8, 15)}],
}


def folder_of(tables):
    folder = tempfile.mkdtemp(prefix="paygl-period-")
    for name, schema in SCHEMAS.items():
        rows = [{f.name: row.get(f.name) for f in schema} for row in tables.get(name, [])]
        assert all(set(row) <= set(schema.names) for row in tables.get(name, [])), name
        pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture(scope="module")
def base():
    return folder_of(TABLES)


EARNINGS, FRINGE, BANK = ("CO", "2462010", None, "1620"), ("CO", "2462020", None, "1640"), ("CO", "0000500", None, "1103")
#: Section, step, debit address, credit address, amount, and both documents.
POSTINGS = [
    # Ann's summer salary of a nine-month year: the 9/12 object, and its fringe to the hold account.
    (1, 1, ("CO", "5100001", None, "2401"), EARNINGS, 1000, "100-1"),
    (1, 2, ("CO", "2462060", None, "2402"), FRINGE, 200, "100-1"),
    # Bob's salary: the line's own account; partial objects and rate; fringe to the ledger's fringe account.
    (1, 1, ("FC", "5200002", "SUB01", "6105"), EARNINGS, 500, "200-1"),
    (1, 2, ("FC", "5209999", "-----", "6205"), FRINGE, 50, "200-1"),
    (1, 1, ("CO", "5100001", None, "6110"), ("CO", "2462030", None, "1630"), 100, "200-1"),  # surcharge
    # Performance pay with an assessment rate, on an account that the ledger doesn't know.
    (1, 1, ("CO", "5300003", None, "6107"), ("CO", "2462040", None, "1620"), 200, "100-1"),
    (1, 2, ("CO", "5300003", "-----", "6207"), FRINGE, 40, "100-1"),
    (1, 4, ("CO", "5300003", "-----", "6302"), FRINGE, 2, "100-1"),  # 5 % of the fringe
    (1, 1, ("CO", "5100001", None, "6110"), EARNINGS, 80, "200-1"),  # non-payroll payment
    (2, 1, ("CO", "2463000", None, "2201"), EARNINGS, 15, "200-1"),  # bus pass returned as cash
    (3, 1, EARNINGS, ("CO", "2400001", None, "2101"), 60, "PAYROLL-DEDUCT"),
    (3, 1, EARNINGS, ("CO", "2400002", None, "2103"), 25, "PAYROLL-DEDUCT"),
    (3, 1, EARNINGS, ("CO", "2462010", None, "2102"), 15, "PAYROLL-DEDUCT"),
    (4, 1, ("CO", "5100001", None, "6210"), ("CO", "2400003", None, "2104"), 30, "PAYROLL-EMPLIA"),
    (5, 1, ("CO", "2400002", None, "2103"), BANK, 25, ("PAYROLL-TPC", "PAYROLL-BANK05")),
    # Eight hours of leave at 41600 / 2080, and 25 % fringe on them.
    (6, 1, ("CO", "5900009", "SUB01", "6104"), ("CO", "5200002", None, "6104"), 160, "200-1"),
    (6, 2, ("CO", "5900009", "SUB01", "6204"), ("CO", "5209999", None, "6204"), 40, "200-1"),
    (7, 1, EARNINGS, BANK, 380, ("PAYROLL-NETPAY", "PAYROLL-BANK05")),  # 300 net and 80 non-payroll
]
TOTALS = {
    "salary": (4, 1595), "fringe": (3, 290), "cpp": (2, 202), "surcharge": (1, 100), "non_payroll": (1, 80), "employee_deductions": (3, 85),
    "cash": (1, 15), "employer": (1, 30), "third_party": (1, 25), "net_pay": (1, 380), "double_included_posted": (0, 0),
    "double_excluded_posted": (0, 0), "batch": (36, 5419), "reconciliation": (36, 5844), "double_included_deferred": (0, 0),
    "double_excluded_deferred": (0, 0),
}


def test_every_output_of_the_run_is_as_worked_by_hand(spark, base, scratch_dir):
    out = os.path.join(scratch_dir, "worked-period")
    check = journal.run_payroll_journal(spark, base, out, RunParameters(run_id=7))
    lines = journal.published(spark, out, "lines").collect()
    expected = Counter()
    for section, step, debit, credit, amount, documents in POSTINGS:
        documents = (documents, documents) if isinstance(documents, str) else documents
        expected[(section, step, *debit, documents[0], D(amount), "D")] += 1
        expected[(section, step, *credit, documents[1], D(amount), "C")] += 1
    assert Counter((r.section, r.step, r.chart, r.account, r.sub_account, r.object, r.document, r.amount, r.side) for r in lines) == expected
    assert {r.category: (r["count"], r.amount) for r in journal.published(spark, out, "control_totals").collect()} == TOTALS
    assert (check["residual"], check["balanced"]) == (1115, False)
    exceptions = journal.published(spark, out, "exceptions").collect()
    assert [(r.reason, r.source_key, r.amount) for r in exceptions] == [("No CPP Account", "4", 10)]

    feed = [r.value for r in journal.published(spark, out, "feed").collect()]
    assert sorted(feed) == sorted(r.line_text for r in lines) and sorted(r.line_no for r in lines) == [*range(1, 37)]
    assert ("2024CO2462060     2402   AC  13PAYDP4100-1              Doe, Ann" + " " * 32
            + "00000000000000200.00D2024-07-312024-07-31" + " " * 10 + "1105AX  " + " " * 39) in feed
    assert [r.value for r in journal.published(spark, out, "reconciliation").collect()] == ["c gl_entry_t 36;", "S trn_ldgr_entr_amt 5844;", "e 02;"]
    assert journal.published(spark, out, "leave_audit").count() == 4

    # A rerun replaces the run's outputs, and one that fails leaves them as they are.
    journal.run_payroll_journal(spark, base, out, RunParameters(run_id=7))
    with pytest.raises(ValueError, match="out of balance"):
        journal.run_payroll_journal(spark, base, out, RunParameters(run_id=7), strict=True)
    broken = folder_of(TABLES | {"gl_accounts": [r for r in TABLES["gl_accounts"] if r["account_nbr"] != "2400001"]})
    with pytest.raises(Exception, match="ledger account 2400001 has 0 active ledger rows"):
        journal.run_payroll_journal(spark, broken, out, RunParameters(run_id=7))
    assert journal.published(spark, out, "lines").count() == 36
    assert journal.published(spark, out, "leave_audit").count() == 4


def test_fringe_is_credited_to_the_account_in_force(spark, base):
    june = RunParameters(start_date=dt.date(2024, 6, 1), end_date=dt.date(2024, 6, 30))
    assert {(r.account, r.object) for r in earnings.fringe_postings(spark, base, june).collect() if r.side == "C"} == {("2462020", "1630")}
    december = RunParameters(start_date=dt.date(2023, 12, 1), end_date=dt.date(2023, 12, 31))
    with pytest.raises(Exception, match="setting KFS_FRINGE_ACCOUNT has no value on 2023-12-31"):
        earnings.fringe_postings(spark, base, december).collect()


def test_leave_takes_the_lines_of_its_real_pay_period(spark, base):
    hourly = RunParameters(payroll=22)
    assert [r.pre_gen_dist_line_id for r in leave.leave_salary_distribution(spark, base, hourly).collect()] == [8]
    for periods, found in ((TABLES["pay_periods"][:1], 0), (TABLES["pay_periods"] + TABLES["pay_periods"][1:2], 2)):
        with pytest.raises(Exception, match=f"leave date 2024-07-10 is in {found} pay periods of payroll 22"):
            leave.leave_salary_distribution(spark, folder_of(TABLES | {"pay_periods": periods}), hourly)
