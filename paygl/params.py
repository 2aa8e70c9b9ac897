"""Run parameters of the payroll jobs.

A journal run covers one payroll over an inclusive date range and one run
type.  The clock and every choice of a run are explicit, frozen values here, so
that a run is reproducible; clearing accounts come from the dated settings
unless they are given.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace
from string import Template

# Payroll id -> origin code printed on every journal line (salaried, hourly).
ORIGIN_CODES = {21: "P4", 22: "P3"}

# Element classification ids used by the posting rules.
EMPLOYEE_DEDUCTION_CLASSES = (28, 30, 31, 32, 36)  # involuntary, pre-tax, tax, voluntary, tax credit
EMPLOYER_CLASSES = (29, 33)  # employer taxes, employer liabilities
NONPAYROLL_CLASS = 35  # non-payroll payments
EARNINGS_CLASSES = (1, 2, 35)  # earnings, supplemental earnings, non-payroll payments
STATE_CLASSIFIED_GROUP = 31  # people group of state classified staff
TRANSITIONAL_STATUSES = (81, 82)  # assignment status types of transitional employees

# Fixed ledger addresses of the posting rules.
BANK_ACCOUNT = "0000500"
BANK_OBJECT = "1103"
PREPAID_OBJECT = "2201"
EMPLOYER_OFFSET_ACCOUNT = "2462010"
EMPLOYER_OFFSET_OBJECT = "1627"
CASH_PAYMENT_ACCOUNT = "2463000"
CASH_PAYMENT_REROUTE = "2462010"
DEFAULT_CHART = "CO"
NO_SUB_ACCOUNT = "-----"

# Element names and set names that select posting branches.
SURCHARGE_ELEMENTS = ("Surcharge Work Study", "Surcharge Work Study Summer")
PERFORMANCE_PAY_ELEMENT = "Performance Pay Norecover"
NINE_MONTH_SALARY_ELEMENT = "Regular Salary 9 Month"
RESEARCH_LEAVE_ELEMENT = "Research Leave"
LEAVE_SALARY_SET = "Research Leave Salary Elements"
TAX_ARREARS_SET = "TAX_ARREARS"
EIC_ADJUSTMENT_ELEMENT = "EIC ADJUSTMENT"
NONPAYROLL_CLASS_NAME = "Non-payroll Payments"
SUMMER_MONTHS = (6, 7, 8)
# Annual hours that turn an annual salary into an hourly rate: nine-month
# salaries (element name containing '9') and twelve-month salaries.
NINE_MONTH_ANNUAL_HOURS = 1560
TWELVE_MONTH_ANNUAL_HOURS = 2080


# The dated settings that hold clearing accounts, by the name of each account.
CLEARING_SETTINGS = {
    "earnings": "KFS_EARNINGS_ACCOUNT",
    "surcharge": "KFS_SURCHARGE_ACCOUNT",
    "fringe": "KFS_FRINGE_ACCOUNT",
    "cpp": "KFS_CPP_ACCOUNT",
    "nine_twelve": "KFS_912_ACCOUNT",
    "nine_twelve_hold": "KFS_912_HOLD_ACCOUNT",
}
# Earnings clearing of the queries that take it as a parameter and read no settings.
EARNINGS_CLEARING = "24620101620"


@dataclass(frozen=True)
class ClearingAccounts:
    """Packed clearing addresses (7-character account, 4-character object) that take the place of the dated settings."""

    earnings: str | None = None
    surcharge: str | None = None
    fringe: str | None = None
    cpp: str | None = None
    nine_twelve: str | None = None
    nine_twelve_hold: str | None = None

    @staticmethod
    def account(packed: str) -> str:
        return packed[:7]

    @staticmethod
    def object(packed: str) -> str:
        return packed[7:11]


@dataclass(frozen=True)
class RunParameters:
    """One journal run: payroll, inclusive period, run type and stamps.

    ``run_type`` is ``'R'`` (regular) or ``'Q'`` (quick pay; it also takes
    reversals ``'V'`` and unknown ``'?'`` run types).  ``run_ts`` is the one
    clock reading of the run; lines carry its date.  ``run_id`` keys the
    audit rows so that a rerun replaces, never duplicates, them.
    """

    start_date: dt.date = dt.date(2024, 7, 1)
    end_date: dt.date = dt.date(2024, 7, 31)
    payroll: int = 21
    run_type: str = "R"
    fiscal_year: int = 2024
    run_ts: dt.datetime = dt.datetime(2024, 7, 31, 18, 0, 0)
    run_id: int = 1
    clearing: ClearingAccounts = field(default_factory=ClearingAccounts)
    cpp_account: str | None = None
    as_of: dt.date = dt.date(2024, 7, 31)

    def __post_init__(self) -> None:
        for name in ("start_date", "end_date", "payroll", "run_type", "fiscal_year", "run_ts"):
            if getattr(self, name) is None:
                raise ValueError(f"run parameter {name} is mandatory")
        if self.run_type not in ("R", "Q"):
            raise ValueError(f"run_type must be 'R' or 'Q', not {self.run_type!r}")
        if self.start_date > self.end_date:
            raise ValueError("start_date is after end_date")

    def with_(self, **changes) -> "RunParameters":
        return replace(self, **changes)

    @property
    def run_date(self) -> dt.date:
        return self.run_ts.date()

    @property
    def is_regular(self) -> bool:
        return self.run_type == "R"

    @property
    def origin_code(self) -> str:
        return ORIGIN_CODES.get(self.payroll, "  ")

    @property
    def earnings_clearing(self) -> str:
        return self.clearing.earnings or EARNINGS_CLEARING

    @property
    def fiscal_period(self) -> str:
        """'13' when the run date is in July of the fiscal year, else blanks."""
        rd = self.run_date
        return "13" if rd.month == 7 and rd.year == self.fiscal_year else "  "

    @property
    def is_summer(self) -> bool:
        return self.end_date.month in SUMMER_MONTHS

    @property
    def month_start(self) -> dt.date:
        return self.end_date.replace(day=1)

    @property
    def next_month_start(self) -> dt.date:
        first = self.month_start
        return (first.replace(year=first.year + 1, month=1) if first.month == 12
                else first.replace(month=first.month + 1))

    def run_types(self, include_unknown: bool = True) -> tuple[str, ...]:
        """Costing run types that belong to this run type."""
        if self.run_type == "R":
            return ("R",)
        return ("Q", "V", "?") if include_unknown else ("Q", "V")

    def sql_values(self) -> dict[str, str]:
        """Parameter values as SQL literals, for the reference SQL templates."""
        def q(s: str) -> str:
            return "'" + s.replace("'", "''") + "'"

        run_types = ", ".join(q(r) for r in self.run_types())
        run_types_no_unknown = ", ".join(q(r) for r in self.run_types(include_unknown=False))
        return {
            "start_date": f"DATE '{self.start_date.isoformat()}'",
            "end_date": f"DATE '{self.end_date.isoformat()}'",
            "month_start": f"DATE '{self.month_start.isoformat()}'",
            "next_month_start": f"DATE '{self.next_month_start.isoformat()}'",
            "as_of": f"DATE '{self.as_of.isoformat()}'",
            "run_date": f"DATE '{self.run_date.isoformat()}'",
            "payroll": str(int(self.payroll)),
            "run_type": q(self.run_type),
            "run_types": run_types,
            "run_types_no_unknown": run_types_no_unknown,
            "is_regular": "TRUE" if self.is_regular else "FALSE",
            "earnings_account": q(self.clearing.account(self.earnings_clearing)),
            "earnings_object": q(self.clearing.object(self.earnings_clearing)),
        }


def render_sql(template: str, params: RunParameters | None = None) -> str:
    """Fill a ``$name`` SQL template with the literals of ``params``."""
    return Template(template).substitute((params or RunParameters()).sql_values())
