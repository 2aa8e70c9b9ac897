"""The clearing accounts in force on a run's end date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paygl.operators.temporal import END, START, covers
from paygl.params import CLEARING_SETTINGS, RunParameters
from paygl.sources.tables import PayrollTables


class Clearing:
    """Accounts and objects of the run's clearing addresses, as columns.

    Each comes from the run's parameters or else from the dated settings; of
    several versions in force the one that starts latest counts.  A posting
    that needs a setting without a value stops the run.
    """

    def __init__(self, t: PayrollTables, p: RunParameters):
        self.given = p.clearing
        self.date = p.end_date
        in_force = t.settings.filter(covers(F.lit(p.end_date), F.col(START), F.col(END)))
        self.settings = in_force.agg(F.struct(*(
            F.max_by("global_value", F.when(F.col("global_name") == setting, F.col(START))).alias(name)
            for name, setting in CLEARING_SETTINGS.items()))).scalar()

    def _packed(self, name: str) -> Column:
        if given := getattr(self.given, name):
            return F.lit(given)
        missing = F.raise_error(F.lit(f"setting {CLEARING_SETTINGS[name]} has no value on {self.date}")).cast("string")
        return F.coalesce(self.settings[name], missing)

    def account(self, name: str) -> Column:
        return F.substring(self._packed(name), 1, 7)

    def object(self, name: str) -> Column:
        return F.substring(self._packed(name), 8, 4)
