"""History checks and reference-data lookups compared with their reference SQL in DuckDB."""

import pytest

from helpers import assert_same_rows, data_dir, duckdb_over
from paygl.params import render_sql
from paygl.plans import history, lookups

CASES = [
    (history.assignment_snapshot, history.ASSIGNMENT_SNAPSHOT_SQL),
    (history.salary_as_of, history.SALARY_AS_OF_SQL),
    (history.dated_history_overlaps, history.DATED_HISTORY_OVERLAPS_SQL),
    (history.dated_history_gaps, history.DATED_HISTORY_GAPS_SQL),
    (history.assignment_name_changes, history.ASSIGNMENT_NAME_CHANGES_SQL),
    (history.element_versions_on_cost_date, history.ELEMENT_VERSIONS_ON_COST_DATE_SQL),
    (lookups.allocation_segments, lookups.ALLOCATION_SEGMENTS_SQL),
    (lookups.element_link_matches, lookups.ELEMENT_LINK_MATCHES_SQL),
    (lookups.leave_attributes, lookups.LEAVE_ATTRIBUTES_SQL),
    (lookups.element_set_members, lookups.ELEMENT_SET_MEMBERS_SQL),
    (lookups.fringe_account_lookup, lookups.FRINGE_ACCOUNT_LOOKUP_SQL),
    (lookups.account_chart_check, lookups.ACCOUNT_CHART_CHECK_SQL),
    (lookups.classification_lookup, lookups.CLASSIFICATION_LOOKUP_SQL),
    (lookups.adjustment_cost_split, lookups.ADJUSTMENT_COST_SPLIT_SQL),
    (lookups.employer_link_coverage, lookups.EMPLOYER_LINK_COVERAGE_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf, fn, sql):
    base = data_dir(sf)
    n = assert_same_rows(fn(spark, base), duckdb_over(base), render_sql(sql))
    assert n >= 0


def test_adjustment_split_partitions_costs(spark):
    base = data_dir("sf0.01")
    split = lookups.adjustment_cost_split(spark, base)
    costs = spark.read.parquet(f"{base}/costs.parquet").filter("balance_or_cost = 'C'")
    assert split.count() == costs.count()
    assert split.select("cost_id").distinct().count() == costs.count()
