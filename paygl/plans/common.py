"""Shared building blocks of the payroll plans: the query wrapper and costed rows."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paygl.functions.columns import prefix
from paygl.operators.temporal import covers
from paygl.params import RunParameters
from paygl.sources.tables import PayrollTables

ASSIGNMENT_COLUMNS = (
    "assignment_id", "person_id", "assignment_number", "full_name", "last_name", "first_name",
    "middle_names", "payroll_id", "job_id", "job_name", "position_id", "people_group_id",
    "organization_id", "location_id", "grade_id", "pay_basis_id", "employment_category",
    "ass_attribute7", "assignment_status_type_id", "active_flag",
    "effective_start_date", "effective_end_date",
)
ELEMENT_COLUMNS = (
    "element_type_id", "element_name", "classification_id", "classification_name", "attribute6",
    "third_party_pay_only_flag", "element_set_names", "effective_start_date", "effective_end_date",
)


def query(fn: Callable[[PayrollTables, RunParameters], DataFrame]):
    """Expose ``fn(tables, params)`` as ``fn(spark, base, params=None)``.

    The wrapped callable reads the payroll tables below ``base``; the plain
    builder stays available as ``.build`` so that jobs compose queries over
    one shared :class:`PayrollTables`.
    """
    @functools.wraps(fn)
    def run(spark: SparkSession, base: str, params: RunParameters | None = None) -> DataFrame:
        return fn(PayrollTables(spark, base), params or RunParameters())

    run.build = fn
    return run


def run_type_matches(run_type: Column, p: RunParameters, include_unknown: bool = True) -> Column:
    """Equal run type; a quick-pay run also takes reversals and (usually) unknown run types."""
    return F.coalesce(run_type.isin(*p.run_types(include_unknown)), F.lit(False))


def in_period(date: Column, p: RunParameters) -> Column:
    return date.between(F.lit(p.start_date), F.lit(p.end_date))


def in_end_month(date: Column, p: RunParameters) -> Column:
    """Same calendar month as the end date, as a half-open range that pushes down."""
    return (date >= F.lit(p.month_start)) & (date < F.lit(p.next_month_start))


def assignments_prefixed(t: PayrollTables, pfx: str = "a_") -> DataFrame:
    return t.assignments.select(*[F.col(c).alias(pfx + c) for c in ASSIGNMENT_COLUMNS])


def elements_prefixed(t: PayrollTables, pfx: str = "e_") -> DataFrame:
    return t.elements.select(*[F.col(c).alias(pfx + c) for c in ELEMENT_COLUMNS])


def costed_rows_for(t: PayrollTables, actions: DataFrame, with_allocation: bool = True,
                    allocation_how: str = "inner") -> DataFrame:
    """Cost rows ('C') of the given actions with result, element, allocation and assignment.

    Element and assignment versions are those covering the action's
    effective date (inclusive); a missing version drops the cost and several
    versions repeat it.  Segment columns keep their raw text, prefixed
    ``seg_``; element columns are prefixed ``e_`` and assignment columns ``a_``.

    Join order follows selectivity: the period's actions filter the costs
    first, then the result supplies the element; the element and allocation
    tables are small and broadcast by their statistics.  Actions, results and
    assignments are many times larger in memory than in their files, by which
    Spark would broadcast them through the driver: they are merged instead.
    """
    costs = t.costs.filter(F.col("balance_or_cost") == "C").select(
        "cost_id", "assignment_action_id", "run_result_id", "cost_allocation_keyflex_id",
        "debit_or_credit", "costed_value")
    results = t.run_results.select("run_result_id", "element_type_id")
    base = costs.join(actions.hint("merge"), "assignment_action_id").join(results.hint("merge"), "run_result_id")
    el = F.broadcast(elements_prefixed(t))
    base = base.join(el, on=[base["element_type_id"] == el["e_element_type_id"],
                             covers(base["effective_date"], el["e_effective_start_date"],
                                    el["e_effective_end_date"])])
    if with_allocation:
        alloc = t.cost_allocations.select(
            F.col("cost_allocation_keyflex_id").alias("seg_keyflex_id"),
            *[F.col(f"segment{i}").alias(f"seg_{i}")
              for i in (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 13)])
        base = base.join(alloc, base["cost_allocation_keyflex_id"] == alloc["seg_keyflex_id"],
                         allocation_how)
    asg = assignments_prefixed(t).hint("merge")
    base = base.join(asg, on=[base["action_assignment_id"] == asg["a_assignment_id"],
                              covers(base["effective_date"], asg["a_effective_start_date"],
                                     asg["a_effective_end_date"])])
    base = base.withColumn("job_class", F.substring("a_job_name", 1, 6))
    if not with_allocation:
        return base
    return base.withColumns({
        "account": prefix("seg_1", 7),
        "object": prefix("seg_2", 4),
        "sub_account": prefix("seg_13", 5),
    })


def period_base(t: PayrollTables, p: RunParameters) -> DataFrame:
    """The period's costed rows of every payroll and run type, built once per run.

    Costs ('C') of the period's completed costing and balance-adjustment
    actions, with their result, the element and assignment versions covering
    the action's date (several versions repeat the row, none drops it), the
    cost's allocation segments (NULL when the allocation is missing:
    ``has_allocation`` is false) and ``adjusted``: whether the costing
    action locks a balance adjustment with a result of the same element.
    Every extract of the run is a filter over this one DataFrame, so the
    journal scans and joins the fact tables once; the lock pairs come from
    the period's own costing actions only.
    """
    def build() -> DataFrame:
        acts = t.pay_actions.filter(
            (F.col("action_status") == "C") & in_period(F.col("effective_date"), p)
            & F.col("action_type").isin("C", "B")).select(
            "assignment_action_id", F.col("assignment_id").alias("action_assignment_id"),
            F.col("payroll_id").alias("action_payroll_id"), "action_type", "effective_date",
            "run_type", "locked_action_ids")
        rows = costed_rows_for(t, acts, allocation_how="left")
        locks = acts.filter(F.col("action_type") == "C").select(
            F.col("assignment_action_id").alias("_adj_action"),
            F.explode("locked_action_ids").alias("_locked"))
        adjustments = t.pay_actions.filter(F.col("action_type") == "B").select(
            F.col("assignment_action_id").alias("_locked"))
        results = t.run_results.select(F.col("assignment_action_id").alias("_locked"),
                                       F.col("element_type_id").alias("_adj_element"))
        pairs = (locks.join(adjustments, "_locked").join(results.hint("merge"), "_locked")
                 .select("_adj_action", "_adj_element").distinct()
                 .withColumn("_adj", F.lit(True)))
        rows = rows.join(pairs, on=[rows["assignment_action_id"] == pairs["_adj_action"],
                                    rows["element_type_id"] == pairs["_adj_element"]], how="left")
        return element_columns(rows).withColumns({
            "adjusted": F.coalesce(F.col("_adj"), F.lit(False)),
            "has_allocation": F.col("seg_keyflex_id").isNotNull(),
        }).drop("_adj_action", "_adj_element", "_adj")

    return t.shared(("period_base", p), build)


DEDUCTION_KEYS = ("element_name", "classification_name", "attribute6", "account",
                  "sub_account", "object")


def deduction_keys() -> list[str]:
    return list(DEDUCTION_KEYS)


def element_columns(df: DataFrame) -> DataFrame:
    """Expose the ``e_`` element columns under their plain names."""
    return df.withColumns({c: F.col("e_" + c) for c in (
        "element_name", "classification_id", "classification_name", "attribute6",
        "third_party_pay_only_flag", "element_set_names")})
