"""Readers for the payroll costing extract.

Every table is read from ``<base>/<name>.parquet`` with an explicit schema so
that a run never infers types from data: ids are ``bigint``, money is
``decimal(15,2)``, rates ``decimal(7,4)`` and codes stay text (leading zeros
matter).  Reads are lazy; Catalyst pushes each query's filters and column
selection down into the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

MONEY = T.DecimalType(15, 2)
RATE = T.DecimalType(7, 4)
LONG = T.LongType()
STR = T.StringType()
DATE = T.DateType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


DATED = (("effective_start_date", DATE), ("effective_end_date", DATE))

SCHEMAS: dict[str, T.StructType] = {
    "assignments": _schema(
        ("assignment_id", LONG), *DATED, ("person_id", LONG), ("assignment_number", STR),
        ("last_name", STR), ("first_name", STR), ("middle_names", STR), ("full_name", STR),
        ("payroll_id", LONG), ("job_id", LONG), ("job_name", STR), ("position_id", LONG),
        ("people_group_id", LONG), ("organization_id", LONG), ("location_id", LONG),
        ("grade_id", LONG), ("pay_basis_id", LONG), ("employment_category", STR),
        ("ass_attribute7", STR), ("assignment_status_type_id", LONG), ("active_flag", STR)),
    "pay_actions": _schema(
        ("assignment_action_id", LONG), ("payroll_action_id", LONG), ("assignment_id", LONG),
        ("payroll_id", LONG), ("action_type", STR), ("action_status", STR),
        ("effective_date", DATE), ("date_earned", DATE), ("run_type", STR),
        ("net_balance", MONEY), ("locked_action_ids", T.ArrayType(LONG, True))),
    "run_results": _schema(
        ("run_result_id", LONG), ("assignment_action_id", LONG), ("element_type_id", LONG),
        ("status", STR), ("input_names", T.ArrayType(STR, True)),
        ("input_values", T.ArrayType(STR, True))),
    "costs": _schema(
        ("cost_id", LONG), ("assignment_action_id", LONG), ("run_result_id", LONG),
        ("cost_allocation_keyflex_id", LONG), ("balance_or_cost", STR),
        ("debit_or_credit", STR), ("costed_value", MONEY)),
    "cost_allocations": _schema(
        ("cost_allocation_keyflex_id", LONG),
        *[(f"segment{i}", STR) for i in (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 13)]),
    "elements": _schema(
        ("element_type_id", LONG), *DATED, ("element_name", STR), ("classification_id", LONG),
        ("classification_name", STR), ("attribute6", STR), ("third_party_pay_only_flag", STR),
        ("element_set_names", T.ArrayType(STR, True))),
    "element_links": _schema(
        ("element_link_id", LONG), *DATED, ("element_type_id", LONG),
        ("cost_allocation_keyflex_id", LONG), ("balancing_keyflex_id", LONG),
        ("job_id", LONG), ("position_id", LONG), ("people_group_id", LONG),
        ("organization_id", LONG), ("location_id", LONG), ("grade_id", LONG),
        ("pay_basis_id", LONG), ("employment_category", STR), ("payroll_id", LONG),
        ("link_to_all_payrolls_flag", STR)),
    "distribution_lines": _schema(
        ("pre_gen_dist_line_id", LONG), ("distribution_interface_id", LONG),
        ("assignment_id", LONG), ("element_type_id", LONG), ("gl_account", STR),
        ("gl_sub_account", STR), ("distribution_date", DATE), ("distribution_amount", MONEY),
        ("dr_cr_flag", STR), ("reversal_entry_flag", STR), ("cost_allocation_keyflex_id", LONG),
        ("header_effective_date", DATE), ("payroll_run_type", STR), ("adjustment", STR),
        ("partial_fringe", STR), ("cpp_rate", RATE)),
    "salary_changes": _schema(
        ("assignment_id", LONG), ("change_date", DATE), ("proposed_salary_n", MONEY),
        ("approved", STR)),
    "double_deductions": _schema(
        ("assignment_id", LONG), ("base_element_id", LONG), ("element_effective_date", DATE),
        ("batch_process_date", DATE), ("element_entry_value", MONEY)),
    "tax_rules": _schema(
        ("emp_fed_tax_rule_id", LONG), *DATED, ("assignment_id", LONG),
        ("medicare_tax_exempt", STR), ("object_version_number", LONG)),
    "gl_accounts": _schema(
        ("account_nbr", STR), ("chart_cd", STR), ("fringe_account_nbr", STR),
        ("inactive_flag", STR)),
    "settings": _schema(("global_name", STR), ("global_value", STR), *DATED),
    "payrolls": _schema(("payroll_id", LONG), ("payroll_name", STR), *DATED),
    "pay_periods": _schema(("payroll_id", LONG), ("start_date", DATE), ("end_date", DATE)),
    "assessment_rates": _schema(("assignment_id", LONG), ("rate_code", LONG), ("rate", RATE), *DATED),
}

TABLE_NAMES = tuple(SCHEMAS)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one payroll table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base.rstrip('/')}/{name}.parquet")


class PayrollTables:
    """Lazy access to the payroll tables below one folder.

    Each attribute is a DataFrame over ``<base>/<name>.parquet``.  Nothing is
    read until a query runs; repeated attribute access returns the same
    DataFrame, so plans that use a table twice share one logical scan.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self.memo: dict = {}

    def shared(self, key, build):
        """One DataFrame per key for this set of tables, so that plans built from it share it.

        Spark reuses the exchanges of a shared sub-plan, so every query that
        filters the same shared base scans and joins the fact tables once.
        """
        if key not in self.memo:
            self.memo[key] = build()
        return self.memo[key]

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    def optional(self, name: str) -> DataFrame | None:
        """An optional input table below the folder, or None when it is absent."""
        path = f"{self.base.rstrip('/')}/{name}.parquet"
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    @cached_property
    def assignments(self) -> DataFrame:
        return self.table("assignments")

    @cached_property
    def pay_actions(self) -> DataFrame:
        return self.table("pay_actions")

    @cached_property
    def run_results(self) -> DataFrame:
        return self.table("run_results")

    @cached_property
    def costs(self) -> DataFrame:
        return self.table("costs")

    @cached_property
    def cost_allocations(self) -> DataFrame:
        return self.table("cost_allocations")

    @cached_property
    def elements(self) -> DataFrame:
        return self.table("elements")

    @cached_property
    def element_links(self) -> DataFrame:
        return self.table("element_links")

    @cached_property
    def distribution_lines(self) -> DataFrame:
        return self.table("distribution_lines")

    @cached_property
    def salary_changes(self) -> DataFrame:
        return self.table("salary_changes")

    @cached_property
    def double_deductions(self) -> DataFrame:
        return self.table("double_deductions")

    @cached_property
    def tax_rules(self) -> DataFrame:
        return self.table("tax_rules")

    @cached_property
    def gl_accounts(self) -> DataFrame:
        return self.table("gl_accounts")

    @cached_property
    def settings(self) -> DataFrame:
        return self.table("settings")

    @cached_property
    def payrolls(self) -> DataFrame:
        return self.table("payrolls")

    @cached_property
    def pay_periods(self) -> DataFrame:
        return self.table("pay_periods")

    @cached_property
    def assessment_rates(self) -> DataFrame:
        return self.table("assessment_rates")
