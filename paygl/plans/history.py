"""Effective-dated history: snapshots, as-of salaries, overlaps, gaps and name audits.

Every dated table is a type-2 dimension (one row per version with inclusive
start and end dates).  These plans answer "what was in force on a date" and
check the histories for the faults that silently drop or multiply joined
rows.  Per-key windows partition by the business key only, so each task
orders the versions of its own keys; the number of versions of one key is
bounded by its change history, never by the size of the fact tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paygl.operators.temporal import covers, history_gaps, history_overlaps, snapshot
from paygl.params import RunParameters
from paygl.plans.common import query
from paygl.sources.tables import PayrollTables

# Dated tables checked for overlaps and gaps, with the business key of each.
DATED_TABLE_KEYS = (
    ("assignments", "assignment_id"),
    ("tax_rules", "emp_fed_tax_rule_id"),
    ("elements", "element_type_id"),
    ("element_links", "element_link_id"),
)


@query
def assignment_snapshot(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Every assignment version in force on ``as_of``, with name, payroll, job class and status."""
    return snapshot(t.assignments, p.as_of).select(
        "assignment_id", "effective_start_date", "assignment_number", "full_name", "payroll_id",
        F.substring("job_name", 1, 6).alias("job_class"), "people_group_id", "organization_id",
        "assignment_status_type_id", "active_flag")


ASSIGNMENT_SNAPSHOT_SQL = """
SELECT assignment_id, effective_start_date, assignment_number, full_name, payroll_id,
       substr(job_name, 1, 6) AS job_class, people_group_id, organization_id,
       assignment_status_type_id, active_flag
FROM assignments WHERE $as_of BETWEEN effective_start_date AND effective_end_date
"""


@query
def salary_as_of(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Each assignment's annual salary on ``as_of``, kept only if the latest change is approved."""
    ch = t.salary_changes.filter(F.col("change_date") <= F.lit(p.as_of))
    latest = ch.groupBy("assignment_id").agg(F.max("change_date").alias("change_date"))
    rows = (ch.join(latest, ["assignment_id", "change_date"])
            .filter(F.col("approved") == "Y")
            .select("assignment_id", "change_date", F.col("proposed_salary_n").alias("salary")))
    return rows.distinct()


SALARY_AS_OF_SQL = """
WITH ch AS (SELECT * FROM salary_changes WHERE change_date <= $as_of),
latest AS (SELECT assignment_id, max(change_date) AS change_date FROM ch GROUP BY 1)
SELECT DISTINCT ch.assignment_id, ch.change_date, ch.proposed_salary_n AS salary
FROM ch JOIN latest USING (assignment_id, change_date)
WHERE ch.approved = 'Y'
"""


def _dated_tables(t: PayrollTables):
    return [(name, key, t.table(name)) for name, key in DATED_TABLE_KEYS]


@query
def dated_history_overlaps(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Ordered pairs of versions of one key whose inclusive ranges intersect, per dated table."""
    parts = [history_overlaps(df, name, key) for name, key, df in _dated_tables(t)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


DATED_HISTORY_OVERLAPS_SQL = """
WITH v AS (
  SELECT 'assignments' AS table_name, assignment_id AS key_id, effective_start_date AS s, effective_end_date AS e FROM assignments
  UNION ALL SELECT 'tax_rules', emp_fed_tax_rule_id, effective_start_date, effective_end_date FROM tax_rules
  UNION ALL SELECT 'elements', element_type_id, effective_start_date, effective_end_date FROM elements
  UNION ALL SELECT 'element_links', element_link_id, effective_start_date, effective_end_date FROM element_links),
n AS (SELECT *, row_number() OVER (PARTITION BY table_name, key_id ORDER BY s, e) AS rn FROM v)
SELECT a.table_name, a.key_id, a.s AS first_start, a.e AS first_end, b.s AS second_start,
       b.e AS second_end, CAST(datediff('day', greatest(a.s, b.s), least(a.e, b.e)) + 1 AS INTEGER) AS overlap_days
FROM n a JOIN n b ON a.table_name = b.table_name AND a.key_id = b.key_id AND a.rn < b.rn AND b.s <= a.e
"""


@query
def dated_history_gaps(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Uncovered stretches between consecutive versions of one key, per dated table."""
    parts = [history_gaps(df, name, key) for name, key, df in _dated_tables(t)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


DATED_HISTORY_GAPS_SQL = """
WITH v AS (
  SELECT 'assignments' AS table_name, assignment_id AS key_id, effective_start_date AS s, effective_end_date AS e FROM assignments
  UNION ALL SELECT 'tax_rules', emp_fed_tax_rule_id, effective_start_date, effective_end_date FROM tax_rules
  UNION ALL SELECT 'elements', element_type_id, effective_start_date, effective_end_date FROM elements
  UNION ALL SELECT 'element_links', element_link_id, effective_start_date, effective_end_date FROM element_links),
p AS (
  SELECT x.table_name, x.key_id, x.s,
         (SELECT max(y.e) FROM v y WHERE y.table_name = x.table_name AND y.key_id = x.key_id AND y.s < x.s) AS prev_end
  FROM v x)
SELECT table_name, key_id, CAST(prev_end + INTERVAL 1 DAY AS DATE) AS gap_start,
       CAST(s - INTERVAL 1 DAY AS DATE) AS gap_end
FROM p WHERE s > prev_end + INTERVAL 1 DAY
"""


@query
def assignment_name_changes(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Surname changes between consecutive versions of an assignment."""
    w = Window.partitionBy("assignment_id").orderBy("effective_start_date")
    v = t.assignments.select("assignment_id", "effective_start_date",
                             F.lag("last_name").over(w).alias("old_last_name"),
                             F.col("last_name").alias("new_last_name"),
                             F.row_number().over(w).alias("_rn"))
    return (v.filter((F.col("_rn") > 1) & ~F.col("old_last_name").eqNullSafe(F.col("new_last_name")))
            .drop("_rn"))


ASSIGNMENT_NAME_CHANGES_SQL = """
WITH v AS (
  SELECT assignment_id, effective_start_date,
         lag(last_name) OVER (PARTITION BY assignment_id ORDER BY effective_start_date) AS old_last_name,
         last_name AS new_last_name,
         row_number() OVER (PARTITION BY assignment_id ORDER BY effective_start_date) AS rn
  FROM assignments)
SELECT assignment_id, effective_start_date, old_last_name, new_last_name
FROM v WHERE rn > 1 AND old_last_name IS DISTINCT FROM new_last_name
"""


@query
def element_versions_on_cost_date(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Each cost with the element version in force on its costing date, or a missing marker.

    Left joins keep every cost: a cost whose action, result or element
    version is missing appears once with NULL element columns.  The element
    table is a fixed-size configuration table, so its join is a broadcast
    with the date test as a residual predicate.  Results and actions grow with
    the costs and are merged with them at any size.
    """
    costs = t.costs.select("cost_id", "assignment_action_id", "run_result_id")
    actions = t.pay_actions.select("assignment_action_id", "effective_date")
    results = t.run_results.select("run_result_id", "element_type_id")
    rows = (costs.join(results.hint("merge"), "run_result_id", "left")
            .join(actions.hint("merge"), "assignment_action_id", "left"))
    el = F.broadcast(t.elements.select(
        F.col("element_type_id").alias("_e_id"), "element_name", "classification_id",
        F.col("effective_start_date").alias("_e_start"),
        F.col("effective_end_date").alias("_e_end")))
    out = rows.join(el, on=[rows["element_type_id"] == el["_e_id"],
                            covers(rows["effective_date"], el["_e_start"], el["_e_end"])],
                    how="left")
    return out.select("cost_id", "effective_date", "element_type_id", "element_name",
                      "classification_id", F.col("_e_id").isNull().alias("missing"))


ELEMENT_VERSIONS_ON_COST_DATE_SQL = """
SELECT c.cost_id, a.effective_date, r.element_type_id, e.element_name, e.classification_id,
       e.element_type_id IS NULL AS missing
FROM costs c
LEFT JOIN pay_actions a ON a.assignment_action_id = c.assignment_action_id
LEFT JOIN run_results r ON r.run_result_id = c.run_result_id
LEFT JOIN elements e ON e.element_type_id = r.element_type_id
 AND a.effective_date BETWEEN e.effective_start_date AND e.effective_end_date
"""
