"""Medicare-flag maintenance: clear the exempt flag of transitional employees, effective-dated.

Candidates are active transitional assignments (status 81 or 82) whose
federal tax rule in force is still Medicare-exempt.  For each candidate the
flag is set to 'N' from the start date d of its current assignment version:

1. no version of the tax rule covers d: rejected, ``no_version``;
2. a version of the rule starts after d: rejected, ``future_version``;
3. an earlier candidate of the same rule (by d, then assignment) was
   already tried: rejected, ``stale_version``;
4. otherwise the covering version is corrected in place when it starts on
   d, else ended at d - 1 and followed by a copy from d to its old end;
   the changed version has flag 'N' and its version number raised by one.

Everything is a join on the tax rule id plus per-rule windows and
aggregates, whose size is bounded by the versions of one rule.  The new
history is always written to a new location, never over the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paygl.operators.temporal import covers, snapshot
from paygl.params import TRANSITIONAL_STATUSES, RunParameters
from paygl.plans.common import query
from paygl.sources.tables import PayrollTables

UPDATED = "Medicare exempt flag updated to N; "
NOT_UPDATED = ("Can not update medicare tax flag; possible future dated entry exists; "
               "update manually; ")
REPORT_HEADER = ("Full Name", "Asg #", "Original Fed Tax Start Date", "Asg Start Date",
                 "Comments")


@query
def medicare_exempt_candidates(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Active transitional employees whose tax rule in force on the run date is Medicare-exempt."""
    asg = snapshot(t.assignments, p.run_date).filter(
        F.col("assignment_status_type_id").isin(*TRANSITIONAL_STATUSES)
        & (F.col("active_flag") == "Y")).select(
        "assignment_id", "full_name", "assignment_number",
        F.col("effective_start_date").alias("asg_start_date"))
    tax = snapshot(t.tax_rules, p.run_date).filter(F.col("medicare_tax_exempt") == "Y").select(
        F.col("assignment_id").alias("t_assignment_id"), "emp_fed_tax_rule_id",
        F.col("effective_start_date").alias("fed_tax_start_date"), "object_version_number")
    return asg.join(tax, asg["assignment_id"] == tax["t_assignment_id"]).drop("t_assignment_id")


MEDICARE_EXEMPT_CANDIDATES_SQL = """
SELECT a.assignment_id, a.full_name, a.assignment_number, a.effective_start_date AS asg_start_date,
       r.emp_fed_tax_rule_id, r.effective_start_date AS fed_tax_start_date, r.object_version_number
FROM assignments a JOIN tax_rules r ON r.assignment_id = a.assignment_id
 AND $run_date BETWEEN r.effective_start_date AND r.effective_end_date AND r.medicare_tax_exempt = 'Y'
WHERE $run_date BETWEEN a.effective_start_date AND a.effective_end_date
  AND a.assignment_status_type_id IN (81, 82) AND a.active_flag = 'Y'
"""


def update_outcomes(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Each candidate with its outcome: ``reason`` NULL when the update applies."""
    cands = medicare_exempt_candidates.build(t, p)
    w = Window.partitionBy("emp_fed_tax_rule_id").orderBy("asg_start_date", "assignment_id")
    cands = cands.withColumn("attempt", F.rank().over(w))
    versions = t.tax_rules.select(F.col("emp_fed_tax_rule_id").alias("v_rule"),
                                  F.col("effective_start_date").alias("v_start"),
                                  F.col("effective_end_date").alias("v_end"))
    keys = cands.select("emp_fed_tax_rule_id", "asg_start_date").distinct()
    tests = keys.join(versions, keys["emp_fed_tax_rule_id"] == versions["v_rule"], "left") \
        .groupBy("emp_fed_tax_rule_id", "asg_start_date").agg(
            F.count(F.when(covers(F.col("asg_start_date"), F.col("v_start"), F.col("v_end")), 1))
            .alias("covering"),
            F.count(F.when(F.col("v_start") > F.col("asg_start_date"), 1)).alias("later"))
    out = cands.join(tests, ["emp_fed_tax_rule_id", "asg_start_date"])
    reason = (F.when(F.col("covering") == 0, F.lit("no_version"))
              .when(F.col("later") > 0, F.lit("future_version"))
              .when(F.col("attempt") > 1, F.lit("stale_version")))
    return out.withColumn("reason", reason).withColumn(
        "comment", F.when(F.col("reason").isNull(), F.lit(UPDATED)).otherwise(F.lit(NOT_UPDATED)))


@query
def tax_flag_job(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Outcome of clearing the Medicare-exempt flag, one row per candidate."""
    return update_outcomes(t, p).select(
        "assignment_id", "emp_fed_tax_rule_id", "full_name", "assignment_number",
        "fed_tax_start_date", "asg_start_date", "comment", "reason")


CANDIDATE_OUTCOMES_CTE = """
cand AS (
  SELECT a.assignment_id, a.full_name, a.assignment_number, a.effective_start_date AS d,
         r.emp_fed_tax_rule_id, r.effective_start_date AS fed_tax_start_date,
         rank() OVER (PARTITION BY r.emp_fed_tax_rule_id ORDER BY a.effective_start_date, a.assignment_id) AS attempt
  FROM assignments a JOIN tax_rules r ON r.assignment_id = a.assignment_id
   AND $run_date BETWEEN r.effective_start_date AND r.effective_end_date AND r.medicare_tax_exempt = 'Y'
  WHERE $run_date BETWEEN a.effective_start_date AND a.effective_end_date
    AND a.assignment_status_type_id IN (81, 82) AND a.active_flag = 'Y'),
outcome AS (
  SELECT c.*,
         CASE WHEN NOT EXISTS (SELECT 1 FROM tax_rules v WHERE v.emp_fed_tax_rule_id = c.emp_fed_tax_rule_id
                               AND c.d BETWEEN v.effective_start_date AND v.effective_end_date) THEN 'no_version'
              WHEN EXISTS (SELECT 1 FROM tax_rules v WHERE v.emp_fed_tax_rule_id = c.emp_fed_tax_rule_id
                           AND v.effective_start_date > c.d) THEN 'future_version'
              WHEN c.attempt > 1 THEN 'stale_version' END AS reason
  FROM cand c)"""

TAX_FLAG_JOB_SQL = f"""
WITH {CANDIDATE_OUTCOMES_CTE}
SELECT assignment_id, emp_fed_tax_rule_id, full_name, assignment_number, fed_tax_start_date,
       d AS asg_start_date,
       CASE WHEN reason IS NULL THEN '{UPDATED}' ELSE '{NOT_UPDATED}' END AS comment, reason
FROM outcome
"""


@query
def medicare_flag_report(t: PayrollTables, p: RunParameters) -> DataFrame:
    """Each candidate with its outcome comment, ordered by full name (NULLs last), then number."""
    return update_outcomes(t, p).select(
        "full_name", "assignment_number", "fed_tax_start_date", "asg_start_date", "comment"
    ).orderBy(F.col("full_name").asc_nulls_last(), F.col("assignment_number").asc_nulls_last())


MEDICARE_FLAG_REPORT_SQL = f"""
WITH {CANDIDATE_OUTCOMES_CTE}
SELECT full_name, assignment_number, fed_tax_start_date, d AS asg_start_date,
       CASE WHEN reason IS NULL THEN '{UPDATED}' ELSE '{NOT_UPDATED}' END AS comment
FROM outcome ORDER BY full_name NULLS LAST, assignment_number NULLS LAST
"""


@query
def medicare_flag_history(t: PayrollTables, p: RunParameters) -> DataFrame:
    """The tax-rule history after the updates; ``changed`` marks new or altered versions."""
    applied = update_outcomes(t, p).filter(F.col("reason").isNull()).select(
        F.col("emp_fed_tax_rule_id").alias("u_rule"), F.col("asg_start_date").alias("d")).distinct()
    rules = t.tax_rules
    rows = rules.join(applied, on=[rules["emp_fed_tax_rule_id"] == applied["u_rule"],
                                   covers(applied["d"], rules["effective_start_date"],
                                          rules["effective_end_date"])], how="left")
    hit = F.col("d").isNotNull()
    same = hit & (F.col("effective_start_date") == F.col("d"))

    def version(start, end, flag, ovn, changed):
        return F.struct(start.alias("effective_start_date"), end.alias("effective_end_date"),
                        flag.alias("medicare_tax_exempt"), ovn.alias("object_version_number"),
                        changed.alias("changed"))

    s, e = F.col("effective_start_date"), F.col("effective_end_date")
    flag, ovn = F.col("medicare_tax_exempt"), F.col("object_version_number")
    n, nxt = F.lit("N"), ovn + 1
    versions = (F.when(~hit, F.array(version(s, e, flag, ovn, F.lit(False))))
                .when(same, F.array(version(s, e, n, nxt, F.lit(True))))
                .otherwise(F.array(version(s, F.date_sub(F.col("d"), 1), flag, ovn, F.lit(True)),
                                   version(F.col("d"), e, n, nxt, F.lit(True)))))
    out = rows.select("emp_fed_tax_rule_id", "assignment_id", F.explode(versions).alias("v"))
    return out.select("emp_fed_tax_rule_id", "v.effective_start_date", "v.effective_end_date",
                      "assignment_id", "v.medicare_tax_exempt",
                      F.col("v.object_version_number").cast("long").alias("object_version_number"),
                      "v.changed")


MEDICARE_FLAG_HISTORY_SQL = f"""
WITH {CANDIDATE_OUTCOMES_CTE},
applied AS (SELECT DISTINCT emp_fed_tax_rule_id AS u_rule, d FROM outcome WHERE reason IS NULL),
x AS (SELECT r.*, u.d FROM tax_rules r LEFT JOIN applied u ON u.u_rule = r.emp_fed_tax_rule_id
      AND u.d BETWEEN r.effective_start_date AND r.effective_end_date)
SELECT emp_fed_tax_rule_id, effective_start_date, effective_end_date, assignment_id,
       medicare_tax_exempt, object_version_number, FALSE AS changed FROM x WHERE d IS NULL
UNION ALL
SELECT emp_fed_tax_rule_id, effective_start_date, effective_end_date, assignment_id, 'N',
       object_version_number + 1, TRUE FROM x WHERE d IS NOT NULL AND effective_start_date = d
UNION ALL
SELECT emp_fed_tax_rule_id, effective_start_date, CAST(d - INTERVAL 1 DAY AS DATE), assignment_id,
       medicare_tax_exempt, object_version_number, TRUE FROM x WHERE d IS NOT NULL AND effective_start_date <> d
UNION ALL
SELECT emp_fed_tax_rule_id, d, effective_end_date, assignment_id, 'N', object_version_number + 1, TRUE
FROM x WHERE d IS NOT NULL AND effective_start_date <> d
"""


def write_quoted_csv(df: DataFrame, path: str, header: tuple[str, ...]) -> int:
    """Write ``df`` in its order as CSV part files, every field quoted and embedded quotes doubled.

    The files hold the rows in the order of their names.  The header is in the
    first one, and only when a row exists; dates are ISO and NULL is an empty
    field.  Returns the number of rows written.
    """
    n = df.count()
    fields = [F.concat(F.lit('"'), F.replace(F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")), F.lit('"'), F.lit('""')), F.lit('"'))
              for c in df.columns]
    lines = df.select(F.concat_ws(",", *fields).alias("line"))
    titles = df.sparkSession.createDataFrame([(",".join(f'"{h}"' for h in header),)] if n else [], "line string").coalesce(1)
    titles.union(lines).write.mode("overwrite").text(path)
    return n


def run_tax_flag_job(spark: SparkSession, base: str, out_dir: str,
                     p: RunParameters | None = None) -> int:
    """Clear Medicare-exempt flags: write the new history and the outcome report below ``out_dir``.

    ``out_dir/tax_rules`` receives the full new history (Parquet) and
    ``out_dir/report`` the quoted CSV report.  Returns the report's row count.
    """
    p = p or RunParameters()
    t = PayrollTables(spark, base)
    root = out_dir.rstrip("/")
    history = medicare_flag_history.build(t, p).drop("changed")
    history.write.mode("overwrite").parquet(f"{root}/tax_rules")
    return write_quoted_csv(medicare_flag_report.build(t, p), f"{root}/report", REPORT_HEADER)
