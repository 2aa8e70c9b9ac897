"""Operators on small hand-built rows, checked against brute-force Python versions."""

import datetime as dt
import itertools

import pytest

from paygl.operators import matching
from paygl.operators.matching import link_criteria_match
from paygl.operators.temporal import history_gaps, history_overlaps

CRITERIA = ("job_id", "position_id", "people_group_id", "organization_id", "location_id",
            "grade_id", "pay_basis_id", "employment_category", "payroll_id")
STRICT = ("job_id", "people_group_id", "organization_id", "location_id", "pay_basis_id")


def _brute_match(a, lk):
    for c in CRITERIA[:-1]:
        want = lk[c]
        if want is None:
            continue
        have = a[c]
        if c in STRICT:
            if have is None or have != want:
                return False
        else:
            default = "0" if c == "employment_category" else 0
            if (default if have is None else have) != want:
                return False
    if lk["payroll_id"] is None or lk["link_to_all_payrolls_flag"] == "Y":
        return True
    return a["payroll_id"] is not None and a["payroll_id"] == lk["payroll_id"]


def test_wildcard_link_match_against_brute_force(spark):
    values = {"job_id": [None, 1, 2], "position_id": [None, 0, 5], "people_group_id": [None, 31],
              "organization_id": [None, 7], "location_id": [None, 3], "grade_id": [None, 0],
              "pay_basis_id": [None, 4], "employment_category": [None, "0", "FT"],
              "payroll_id": [None, 21, 22]}
    keys = list(values)
    combos = [dict(zip(keys, v)) for v in itertools.islice(itertools.product(*values.values()), 0, None, 37)]
    asg = [dict(c, assignment_id=i) for i, c in enumerate(combos)]
    links = [dict(c, element_link_id=i, link_to_all_payrolls_flag=f)
             for i, (c, f) in enumerate(zip(combos[::3], itertools.cycle(["N", "Y", None])))]
    schema_a = ", ".join(["assignment_id long"] + [
        f"{k} {'string' if k == 'employment_category' else 'long'}" for k in keys])
    schema_l = ", ".join(["element_link_id long", "link_to_all_payrolls_flag string"] + [
        f"{k} {'string' if k == 'employment_category' else 'long'}" for k in keys])
    a_df = spark.createDataFrame([tuple(r[c] for c in ["assignment_id"] + keys) for r in asg],
                                 schema_a)
    l_df = spark.createDataFrame(
        [tuple(r[c] for c in ["element_link_id", "link_to_all_payrolls_flag"] + keys)
         for r in links], schema_l)
    a_df = a_df.select(*[a_df[c].alias("a_" + c) for c in a_df.columns])
    l_df = l_df.select(*[l_df[c].alias("l_" + c) for c in l_df.columns])
    got = {(r[0], r[1]) for r in a_df.join(l_df, link_criteria_match(a_df, l_df, "a_", "l_"))
           .select("a_assignment_id", "l_element_link_id").collect()}
    expected = {(a["assignment_id"], lk["element_link_id"]) for a in asg for lk in links
                if _brute_match(a, lk)}
    assert got == expected
    assert expected


def _d(s):
    return dt.date.fromisoformat(s)


def test_history_overlaps_and_gaps_against_brute_force(spark):
    # hand-built versions: a clean key, an overlapping key, a gapped key, same-day starts
    rows = [(1, "2024-01-01", "2024-03-31"), (1, "2024-04-01", "4712-12-31"),
            (2, "2024-01-01", "2024-06-30"), (2, "2024-03-01", "2024-04-30"),
            (2, "2024-06-30", "2024-12-31"),
            (3, "2024-01-01", "2024-01-31"), (3, "2024-03-01", "2024-03-31"),
            (3, "2024-03-02", "2024-05-31"), (3, "2024-09-01", "4712-12-31"),
            (4, "2024-02-01", "2024-02-10"), (4, "2024-02-01", "2024-02-20")]
    df = spark.createDataFrame([(k, _d(s), _d(e)) for k, s, e in rows],
                               "k long, effective_start_date date, effective_end_date date")
    got_o = {(r["key_id"], r["first_start"], r["first_end"], r["second_start"], r["second_end"],
              r["overlap_days"]) for r in history_overlaps(df, "t", "k").collect()}
    versions = sorted((k, _d(s), _d(e)) for k, s, e in rows)
    exp_o = set()
    for (k1, s1, e1), (k2, s2, e2) in itertools.combinations(versions, 2):
        if k1 == k2 and s2 <= e1:
            exp_o.add((k1, s1, e1, s2, e2, (min(e1, e2) - max(s1, s2)).days + 1))
    assert got_o == exp_o
    got_g = {(r["key_id"], r["gap_start"], r["gap_end"]) for r in history_gaps(df, "t", "k").collect()}
    exp_g = set()
    for k, s, e in versions:
        earlier = [e2 for k2, s2, e2 in versions if k2 == k and s2 < s]
        if earlier and s > max(earlier) + dt.timedelta(days=1):
            exp_g.add((k, max(earlier) + dt.timedelta(days=1), s - dt.timedelta(days=1)))
    assert got_g == exp_g
    assert exp_g and exp_o


def test_ledger_check_runs_even_for_a_count(spark):
    ledger = spark.createDataFrame([("1234567", "CO", None, "N"), ("1234567", "MB", None, "N"), ("7654321", "CO", None, "N")],
                                   "account_nbr string, chart_cd string, fringe_account_nbr string, inactive_flag string")
    rows = spark.createDataFrame([("7654321",), ("1234567",)], "account string")
    checked = matching.strict_chart_lookup(rows, ledger, "account", "chart")
    assert matching.strict_chart_lookup(rows.limit(1), ledger, "account", "chart").count() == 1
    with pytest.raises(Exception, match="has 2 active ledger rows"):
        checked.count()
    ambiguous = {r.account_nbr: r.ambiguous for r in matching.resolved_ledger(ledger).collect()}
    assert ambiguous == {"1234567": True, "7654321": False}
