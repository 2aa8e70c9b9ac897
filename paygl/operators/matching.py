"""Rule matching and lookups: element links, balance adjustments, attribute
pivots, element sets and ledger-account lookups.

The rule tables (element links, elements, the ledger account list) are small
configuration tables; Spark broadcasts them when their statistics are under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a sort-merge join
otherwise, so no plan here depends on a table staying small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paygl.functions.columns import prefix

# Link criteria where an assignment NULL never matches a set criterion.
STRICT_CRITERIA = ("job_id", "people_group_id", "organization_id", "location_id", "pay_basis_id")
# Link criteria where an assignment NULL is read as 0 ('0' for text).
ZERO_DEFAULT_CRITERIA = ("position_id", "grade_id")
TEXT_ZERO_DEFAULT_CRITERIA = ("employment_category",)
LINK_CRITERIA = STRICT_CRITERIA + ZERO_DEFAULT_CRITERIA + TEXT_ZERO_DEFAULT_CRITERIA + ("payroll_id",)


def link_criteria_match(row: DataFrame, link: DataFrame, row_prefix: str = "",
                        link_prefix: str = "") -> Column:
    """Wildcard match of an element link against assignment attributes.

    A NULL link criterion matches anything.  Job, people group, organisation,
    location and pay basis must equal the assignment's value (an assignment
    NULL never matches).  Position and grade compare with an assignment NULL
    read as 0, employment category with it read as '0'.  Payroll must equal
    unless the link applies to all payrolls.
    """
    def r(c):
        return row[row_prefix + c]

    def lk(c):
        return link[link_prefix + c]

    cond = F.lit(True)
    for c in STRICT_CRITERIA:
        cond = cond & (lk(c).isNull() | (lk(c) == r(c)))
    for c in ZERO_DEFAULT_CRITERIA:
        cond = cond & (lk(c).isNull() | (lk(c) == F.coalesce(r(c), F.lit(0))))
    for c in TEXT_ZERO_DEFAULT_CRITERIA:
        cond = cond & (lk(c).isNull() | (lk(c) == F.coalesce(r(c), F.lit("0"))))
    cond = cond & (lk("payroll_id").isNull() | (lk("link_to_all_payrolls_flag") == "Y")
                   | (lk("payroll_id") == r("payroll_id")))
    return F.coalesce(cond, F.lit(False))


def link_columns(links: DataFrame, pfx: str = "l_") -> DataFrame:
    return links.select(*[F.col(c).alias(pfx + c) for c in links.columns])


def adjusted_action_elements(pay_actions: DataFrame, run_results: DataFrame) -> DataFrame:
    """(costing action, element) pairs returned through a balance adjustment.

    A costing action's ``locked_action_ids`` name the actions it locks; a
    pair is adjusted when a locked action of type 'B' has a run result of
    that element.  Only costing actions that lock something are exploded,
    so the result is small next to the costs it filters.
    """
    locks = (pay_actions.filter(F.size("locked_action_ids") > 0)
             .select(F.col("assignment_action_id").alias("costing_action_id"),
                     F.explode("locked_action_ids").alias("locked_action_id")))
    balance_adjustments = (pay_actions.filter(F.col("action_type") == "B")
                           .select(F.col("assignment_action_id").alias("locked_action_id")))
    results = run_results.select(F.col("assignment_action_id").alias("locked_action_id"),
                                 "element_type_id")
    return (locks.join(balance_adjustments, "locked_action_id")
            .join(results, "locked_action_id")
            .select("costing_action_id", "element_type_id").distinct())


def input_value(names: Column, values: Column, name: str) -> Column:
    """The value at the first position of ``name`` in a parallel names/values list."""
    pos = F.array_position(names, name)
    return F.when(pos > 0, F.try_element_at(values, pos.cast("int")))


def attribute_pivot(run_results: DataFrame, names=("Hours", "Date", "Reason")) -> DataFrame:
    """Pivot a run result's attribute-value inputs into one column per name.

    Adds ``<name>_text`` (lower-case name) for each requested name and
    ``complete``, true when every name is present even if its value is NULL.
    """
    out = run_results
    complete = F.lit(True)
    for n in names:
        out = out.withColumn(f"{n.lower()}_text", input_value(F.col("input_names"),
                                                              F.col("input_values"), n))
        complete = complete & (F.array_position(F.col("input_names"), n) > 0)
    return out.withColumn("complete", F.coalesce(complete, F.lit(False)))


def in_set(set_names: Column, name: str) -> Column:
    return F.coalesce(F.array_contains(set_names, name), F.lit(False))


def resolved_ledger(gl_accounts: DataFrame) -> DataFrame:
    """One ledger row per account number, with an ``ambiguous`` marker.

    Copies that agree on chart and fringe account collapse to one row.
    Conflicting copies resolve to the single active copy when there is one,
    else to the smallest chart; they are marked ``ambiguous`` so that the
    journal reports every posting that used them instead of doubling it.
    """
    active = (F.col("inactive_flag") == "N").cast("int")
    ranked = gl_accounts.select(
        "account_nbr",
        F.struct((1 - F.coalesce(active, F.lit(0))).alias("inactive"),
                 F.coalesce(F.col("chart_cd"), F.lit("~")).alias("chart_key"),
                 F.col("chart_cd"), F.col("fringe_account_nbr")).alias("v"),
        F.struct(F.col("chart_cd"), F.col("fringe_account_nbr")).alias("variant"))
    # A struct with NULL fields is a value of its own, so a missing fringe account counts too.
    out = ranked.groupBy("account_nbr").agg(F.min("v").alias("v"), F.count_distinct("variant").alias("variants"))
    return out.select("account_nbr", F.col("v.chart_cd").alias("chart_cd"),
                      F.col("v.fringe_account_nbr").alias("fringe_account_nbr"),
                      (F.col("variants") > 1).alias("ambiguous"))


def fringe_account_lookup(rows: DataFrame, gl_accounts: DataFrame, account: str,
                          override: str) -> DataFrame:
    """Fringe account and chart of each row, from the override or the ledger's fringe account.

    Looks up ``account_nbr = coalesce(override, account)`` (inactive flag
    ignored; a duplicated ledger row repeats the row).  Adds ``fringe_account``,
    ``fringe_chart`` and ``fringe_found``:

    * override found: the override and its chart;
    * no override, found: the ledger fringe account ('0000000' means the
      account itself) and the account's chart;
    * not found: the account itself and chart 'CO'.

    A NULL ``fringe_account`` means the earning has no fringe account.
    """
    amb = (F.col("ambiguous") if "ambiguous" in gl_accounts.columns else F.lit(False))
    gl = gl_accounts.select(F.col("account_nbr").alias("_fl_nbr"),
                            F.col("chart_cd").alias("_fl_chart"),
                            F.col("fringe_account_nbr").alias("_fl_fringe"),
                            amb.alias("_fl_amb"))
    joined = rows.join(gl, on=F.coalesce(rows[override], rows[account]) == gl["_fl_nbr"],
                       how="left")
    found = joined["_fl_nbr"].isNotNull()
    fringe = (F.when(~found, F.col(account))
              .when(F.col(override).isNotNull(), F.col(override))
              .when(F.col("_fl_fringe") == "0000000", F.col(account))
              .otherwise(F.col("_fl_fringe")))
    return (joined.withColumn("fringe_account", fringe)
            .withColumn("fringe_chart", F.when(found, F.col("_fl_chart")).otherwise(F.lit("CO")))
            .withColumn("fringe_found", found)
            .withColumn("fringe_ambiguous", F.coalesce(F.col("_fl_amb"), F.lit(False)))
            .drop("_fl_nbr", "_fl_chart", "_fl_fringe", "_fl_amb"))


def active_account_counts(gl_accounts: DataFrame) -> DataFrame:
    """Per ledger account: rows flagged active ('N' inactive flag) and all rows."""
    return gl_accounts.groupBy("account_nbr").agg(
        F.count(F.when(F.col("inactive_flag") == "N", 1)).alias("active_rows"),
        F.count(F.lit(1)).alias("all_rows"),
        F.max(F.when(F.col("inactive_flag") == "N", F.col("chart_cd"))).alias("active_chart"),
    )


def strict_chart_lookup(rows: DataFrame, gl_accounts: DataFrame, account: str,
                        out: str) -> DataFrame:
    """Chart of the active ledger row of ``account`` (padded to 7 characters).

    Anything but exactly one active row raises an error when the plan runs,
    before any sink commits its output.
    """
    counts = active_account_counts(gl_accounts).select(
        F.col("account_nbr").alias(f"_{out}_nbr"), F.col("active_rows").alias(f"_{out}_n"),
        F.col("active_chart").alias(f"_{out}_chart"))
    key = F.rpad(F.coalesce(prefix(F.col(account), 7), F.lit(" ")), 7, " ")
    joined = rows.join(counts, on=key == counts[f"_{out}_nbr"], how="left")
    n = F.coalesce(F.col(f"_{out}_n"), F.lit(0))
    # A filter runs whichever columns are read, so no count or narrow selection skips the check.
    checked = F.when(n == 1, F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("ledger account "), F.coalesce(F.col(account), F.lit("NULL")),
                               F.lit(" has "), n.cast("string"),
                               F.lit(" active ledger rows, expected exactly one"))).cast("boolean"))
    return joined.where(checked).withColumn(out, F.col(f"_{out}_chart")).drop(f"_{out}_nbr", f"_{out}_n", f"_{out}_chart")
