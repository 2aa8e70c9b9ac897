"""Reference-data lookups the posting rules depend on.

Segments of cost allocations, wildcard element-link matching, run-result
attribute pivots, element sets, fringe-account and chart lookups, and the
split of costs by balance adjustments.  The rule tables (elements, element
links, ledger accounts) are fixed-size configuration tables and are joined by
broadcast; the fact-side inputs (costs, run results) are only ever filtered,
projected and pre-aggregated before they meet anything that shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygl.functions.columns import prefix, rate
from paygl.operators.matching import (
    active_account_counts,
    adjusted_action_elements,
    attribute_pivot,
    fringe_account_lookup as fringe_lookup,
    link_criteria_match,
)
from paygl.operators.temporal import covers, snapshot
from paygl.params import EMPLOYER_CLASSES, RunParameters
from paygl.plans.common import query
from paygl.sources.tables import PayrollTables

FOUR_BLANKS = "    "


def segment_fields(allocations: DataFrame) -> DataFrame:
    """Named, typed ledger fields of each cost allocation, with the earnings defaults."""
    def obj(c):
        return F.coalesce(prefix(c, 4), F.lit(FOUR_BLANKS))

    return allocations.select(
        "cost_allocation_keyflex_id",
        prefix("segment1", 7).alias("account"),
        prefix("segment2", 4).alias("object"),
        prefix("segment3", 7).alias("fringe_account_override"),
        prefix("segment13", 5).alias("sub_account"),
        rate("segment4").alias("fringe_rate"),
        obj("segment5").alias("fringe_object"),
        rate("segment6").alias("partial_rate"),
        obj("segment7").alias("partial_fringe_object"),
        prefix("segment8", 4).alias("partial_earnings_object"),
        obj("segment9").alias("cpp_object"),
        rate("segment10").alias("cpp_rate"),
        obj("segment11").alias("cpp_fringe_object"),
    )


@query
def allocation_segments(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Each cost allocation's positional text segments as named, typed ledger fields."""
    return segment_fields(t.cost_allocations)


def _sql_rate(c: str) -> str:
    return (f"CASE WHEN trim({c}) IS NULL OR trim({c}) = '' THEN CAST(0 AS DECIMAL(7,4)) "
            f"ELSE TRY_CAST(trim({c}) AS DECIMAL(7,4)) END")


def _sql_obj(c: str) -> str:
    return f"coalesce(substr(nullif({c}, ''), 1, 4), '    ')"


ALLOCATION_SEGMENTS_SQL = f"""
SELECT cost_allocation_keyflex_id,
       substr(nullif(segment1, ''), 1, 7) AS account,
       substr(nullif(segment2, ''), 1, 4) AS object,
       substr(nullif(segment3, ''), 1, 7) AS fringe_account_override,
       substr(nullif(segment13, ''), 1, 5) AS sub_account,
       {_sql_rate('segment4')} AS fringe_rate,
       {_sql_obj('segment5')} AS fringe_object,
       {_sql_rate('segment6')} AS partial_rate,
       {_sql_obj('segment7')} AS partial_fringe_object,
       substr(nullif(segment8, ''), 1, 4) AS partial_earnings_object,
       {_sql_obj('segment9')} AS cpp_object,
       {_sql_rate('segment10')} AS cpp_rate,
       {_sql_obj('segment11')} AS cpp_fringe_object
FROM cost_allocations
"""


@query
def element_link_matches(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Element links that apply to each assignment version on ``as_of`` (all matches, wildcards).

    Links are a fixed-size rule table; with no equality key between the two
    sides the match is a broadcast nested-loop join whose condition is the
    wildcard test, so each assignment row is tested against the rules in
    the task that holds it.
    """
    asg = snapshot(t.assignments, p.as_of).select(
        *[F.col(c).alias("a_" + c) for c in (
            "assignment_id", "job_id", "position_id", "people_group_id", "organization_id",
            "location_id", "grade_id", "pay_basis_id", "employment_category", "payroll_id")])
    links = snapshot(t.element_links, p.as_of)
    lk = F.broadcast(links.select(*[F.col(c).alias("l_" + c) for c in links.columns]))
    out = asg.join(lk, on=link_criteria_match(asg, lk, "a_", "l_"))
    return out.select(F.col("a_assignment_id").alias("assignment_id"),
                      F.col("l_element_link_id").alias("element_link_id"),
                      F.col("l_element_type_id").alias("element_type_id"),
                      F.col("l_cost_allocation_keyflex_id").alias("cost_allocation_keyflex_id"),
                      F.col("l_balancing_keyflex_id").alias("balancing_keyflex_id"))


def link_match_sql(a: str, lk: str) -> str:
    """SQL text of the wildcard link test between assignment alias ``a`` and link alias ``lk``."""
    strict = " AND ".join(f"({lk}.{c} IS NULL OR {lk}.{c} = {a}.{c})" for c in (
        "job_id", "people_group_id", "organization_id", "location_id", "pay_basis_id"))
    zero = " AND ".join(f"({lk}.{c} IS NULL OR {lk}.{c} = coalesce({a}.{c}, 0))"
                        for c in ("position_id", "grade_id"))
    return (f"{strict} AND {zero} AND ({lk}.employment_category IS NULL OR "
            f"{lk}.employment_category = coalesce({a}.employment_category, '0')) AND "
            f"({lk}.payroll_id IS NULL OR {lk}.link_to_all_payrolls_flag = 'Y' OR "
            f"{lk}.payroll_id = {a}.payroll_id)")


ELEMENT_LINK_MATCHES_SQL = f"""
SELECT a.assignment_id, l.element_link_id, l.element_type_id, l.cost_allocation_keyflex_id,
       l.balancing_keyflex_id
FROM assignments a JOIN element_links l
  ON $as_of BETWEEN l.effective_start_date AND l.effective_end_date
 AND {link_match_sql('a', 'l')}
WHERE $as_of BETWEEN a.effective_start_date AND a.effective_end_date
"""


@query
def leave_attributes(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Each run result's attribute-value inputs pivoted into hours, date and reason columns."""
    rr = t.run_results.filter(F.size("input_names") > 0).select(
        "run_result_id", "input_names", "input_values")
    return attribute_pivot(rr).select("run_result_id", "hours_text", "date_text", "reason_text",
                                      "complete")


LEAVE_ATTRIBUTES_SQL = """
SELECT run_result_id,
       input_values[list_position(input_names, 'Hours')] AS hours_text,
       input_values[list_position(input_names, 'Date')] AS date_text,
       input_values[list_position(input_names, 'Reason')] AS reason_text,
       coalesce(list_position(input_names, 'Hours') IS NOT NULL
                AND list_position(input_names, 'Date') IS NOT NULL
                AND list_position(input_names, 'Reason') IS NOT NULL, FALSE) AS complete
FROM run_results WHERE len(input_names) > 0
"""


@query
def element_set_members(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Elements included in each named element set on ``as_of``."""
    el = snapshot(t.elements, p.as_of)
    return el.select(F.explode(F.array_distinct("element_set_names")).alias("element_set_name"),
                     "element_type_id", "element_name")


ELEMENT_SET_MEMBERS_SQL = """
SELECT s.element_set_name, e.element_type_id, e.element_name
FROM elements e, unnest(list_distinct(e.element_set_names)) AS s(element_set_name)
WHERE $as_of BETWEEN e.effective_start_date AND e.effective_end_date
"""


@query
def fringe_account_lookup(t: PayrollTables, p: RunParameters) -> DataFrame:
    """The account and chart that carry each allocation's fringe charge."""
    alloc = t.cost_allocations.select("cost_allocation_keyflex_id",
                                      prefix("segment1", 7).alias("account"),
                                      prefix("segment3", 7).alias("override"))
    out = fringe_lookup(alloc, F.broadcast(t.gl_accounts), "account", "override")
    return out.select("cost_allocation_keyflex_id", "account", "fringe_account",
                      F.col("fringe_chart").alias("chart"), F.col("fringe_found").alias("found"))


FRINGE_ACCOUNT_LOOKUP_SQL = """
WITH a AS (
  SELECT cost_allocation_keyflex_id, substr(nullif(segment1, ''), 1, 7) AS account,
         substr(nullif(segment3, ''), 1, 7) AS override
  FROM cost_allocations)
SELECT a.cost_allocation_keyflex_id, a.account,
       CASE WHEN g.account_nbr IS NULL THEN a.account
            WHEN a.override IS NOT NULL THEN a.override
            WHEN g.fringe_account_nbr = '0000000' THEN a.account
            ELSE g.fringe_account_nbr END AS fringe_account,
       CASE WHEN g.account_nbr IS NULL THEN 'CO' ELSE g.chart_cd END AS chart,
       g.account_nbr IS NOT NULL AS found
FROM a LEFT JOIN gl_accounts g ON g.account_nbr = coalesce(a.override, a.account)
"""


@query
def account_chart_check(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Ledger accounts used by cost allocations without exactly one active ledger row."""
    used = (t.cost_allocations.select(prefix("segment1", 7).alias("account"))
            .filter(F.col("account").isNotNull()).distinct())
    counts = active_account_counts(t.gl_accounts)
    out = used.join(counts, used["account"] == counts["account_nbr"], "left")
    active = F.coalesce(F.col("active_rows"), F.lit(0))
    return out.filter(active != 1).select(
        "account", active.cast("long").alias("active_rows"),
        F.coalesce(F.col("all_rows"), F.lit(0)).cast("long").alias("all_rows"))


ACCOUNT_CHART_CHECK_SQL = """
WITH used AS (SELECT DISTINCT substr(nullif(segment1, ''), 1, 7) AS account FROM cost_allocations),
c AS (SELECT account_nbr, count(*) FILTER (WHERE inactive_flag = 'N') AS active_rows,
             count(*) AS all_rows FROM gl_accounts GROUP BY 1)
SELECT u.account, CAST(coalesce(c.active_rows, 0) AS BIGINT) AS active_rows,
       CAST(coalesce(c.all_rows, 0) AS BIGINT) AS all_rows
FROM used u LEFT JOIN c ON c.account_nbr = u.account
WHERE u.account IS NOT NULL AND coalesce(c.active_rows, 0) <> 1
"""


@query
def classification_lookup(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Short classification name of each costed element on ``as_of``, or '???'."""
    ids = t.run_results.select("element_type_id").distinct()
    el = F.broadcast(snapshot(t.elements, p.as_of).select(
        F.col("element_type_id").alias("_e_id"),
        F.substring("classification_name", 1, 7).alias("_prefix")))
    out = ids.join(el, ids["element_type_id"] == el["_e_id"], "left")
    return out.select("element_type_id",
                      F.coalesce(F.col("_prefix"), F.lit("???")).alias("class_prefix")).distinct()


CLASSIFICATION_LOOKUP_SQL = """
SELECT DISTINCT i.element_type_id, coalesce(substr(e.classification_name, 1, 7), '???') AS class_prefix
FROM (SELECT DISTINCT element_type_id FROM run_results) i
LEFT JOIN elements e ON e.element_type_id = i.element_type_id
 AND $as_of BETWEEN e.effective_start_date AND e.effective_end_date
"""


@query
def adjustment_cost_split(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Costs split into those returned through a balance adjustment of their element and the rest."""
    costs = t.costs.filter(F.col("balance_or_cost") == "C").select(
        "cost_id", "assignment_action_id", "run_result_id")
    results = t.run_results.select("run_result_id", "element_type_id")
    rows = costs.join(results, "run_result_id", "left")
    adj = adjusted_action_elements(t.pay_actions, t.run_results).select(
        F.col("costing_action_id").alias("_adj_action"),
        F.col("element_type_id").alias("_adj_element"), F.lit(True).alias("_adj"))
    out = rows.join(adj, on=[rows["assignment_action_id"] == adj["_adj_action"],
                             rows["element_type_id"] == adj["_adj_element"]], how="left")
    return out.select("cost_id", "element_type_id",
                      F.coalesce(F.col("_adj"), F.lit(False)).alias("adjusted"))


ADJUSTED_PAIRS_SQL = """
SELECT DISTINCT k.assignment_action_id AS costing_action_id, rb.element_type_id
FROM pay_actions k, unnest(k.locked_action_ids) AS l(locked_id)
JOIN pay_actions b ON b.assignment_action_id = l.locked_id AND b.action_type = 'B'
JOIN run_results rb ON rb.assignment_action_id = b.assignment_action_id
"""

ADJUSTMENT_COST_SPLIT_SQL = f"""
WITH adj AS ({ADJUSTED_PAIRS_SQL})
SELECT c.cost_id, r.element_type_id, adj.costing_action_id IS NOT NULL AS adjusted
FROM costs c
LEFT JOIN run_results r ON r.run_result_id = c.run_result_id
LEFT JOIN adj ON adj.costing_action_id = c.assignment_action_id AND adj.element_type_id = r.element_type_id
WHERE c.balance_or_cost = 'C'
"""


@query
def employer_link_coverage(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Per employer cost and assignment version: how many element links match on the costing date.

    Zero exposes costs that vanish from the employer extract, several the
    ones it multiplies.  The links join on the element (an equality) with
    the date and wildcard tests as residual predicates; the count is a
    grouped aggregate keyed by the cost row.
    """
    costs = t.costs.filter(F.col("balance_or_cost") == "C").select(
        "cost_id", "assignment_action_id", "run_result_id")
    actions = t.pay_actions.select("assignment_action_id", "effective_date",
                                   F.col("assignment_id").alias("action_assignment_id"))
    results = t.run_results.select("run_result_id", "element_type_id")
    rows = costs.join(actions, "assignment_action_id").join(results, "run_result_id")
    el = F.broadcast(t.elements.filter(F.col("classification_id").isin(*EMPLOYER_CLASSES))
                     .select(F.col("element_type_id").alias("_e_id"),
                             F.col("effective_start_date").alias("_e_start"),
                             F.col("effective_end_date").alias("_e_end")))
    rows = rows.join(el, on=[rows["element_type_id"] == el["_e_id"],
                             covers(rows["effective_date"], el["_e_start"], el["_e_end"])])
    asg = t.assignments.select(*[F.col(c).alias("a_" + c) for c in (
        "assignment_id", "effective_start_date", "effective_end_date", "job_id", "position_id",
        "people_group_id", "organization_id", "location_id", "grade_id", "pay_basis_id",
        "employment_category", "payroll_id")])
    rows = rows.join(asg, on=[rows["action_assignment_id"] == asg["a_assignment_id"],
                              covers(rows["effective_date"], asg["a_effective_start_date"],
                                     asg["a_effective_end_date"])])
    links = t.element_links
    lk = F.broadcast(links.select(*[F.col(c).alias("l_" + c) for c in links.columns]))
    matched = rows.join(lk, on=[rows["element_type_id"] == lk["l_element_type_id"],
                                covers(rows["effective_date"], lk["l_effective_start_date"],
                                       lk["l_effective_end_date"]),
                                link_criteria_match(rows, lk, "a_", "l_")], how="left")
    return (matched.groupBy("cost_id", "a_assignment_id", "a_effective_start_date",
                            "effective_date", "element_type_id", "_e_start")
            .agg(F.count("l_element_link_id").alias("matching_links"))
            .select("cost_id", F.col("a_assignment_id").alias("assignment_id"),
                    "effective_date", "element_type_id", "matching_links"))


EMPLOYER_LINK_COVERAGE_SQL = f"""
WITH r AS (
  SELECT c.cost_id, a.effective_date, x.element_type_id, e.effective_start_date AS e_start,
         s.assignment_id, s.effective_start_date AS a_start, s.job_id, s.position_id,
         s.people_group_id, s.organization_id, s.location_id, s.grade_id, s.pay_basis_id,
         s.employment_category, s.payroll_id
  FROM costs c
  JOIN pay_actions a ON a.assignment_action_id = c.assignment_action_id
  JOIN run_results x ON x.run_result_id = c.run_result_id
  JOIN elements e ON e.element_type_id = x.element_type_id AND e.classification_id IN (29, 33)
   AND a.effective_date BETWEEN e.effective_start_date AND e.effective_end_date
  JOIN assignments s ON s.assignment_id = a.assignment_id
   AND a.effective_date BETWEEN s.effective_start_date AND s.effective_end_date
  WHERE c.balance_or_cost = 'C')
SELECT r.cost_id, r.assignment_id, r.effective_date, r.element_type_id,
       CAST(count(l.element_link_id) AS BIGINT) AS matching_links
FROM r LEFT JOIN element_links l ON l.element_type_id = r.element_type_id
 AND r.effective_date BETWEEN l.effective_start_date AND l.effective_end_date
 AND {link_match_sql('r', 'l')}
GROUP BY r.cost_id, r.assignment_id, r.a_start, r.effective_date, r.element_type_id, r.e_start
"""
