"""paygl: payroll costing to general-ledger journal processing on Apache Spark.

The package turns a payroll costing extract (pay actions, run results, costs,
cost allocations and effective-dated HR tables) into a double-entry ledger
journal with control totals, reconciliation and audit output, and applies
effective-dated corrections to tax rules with a per-row outcome report.

Layout:

* ``sources``   -- table readers with explicit schemas, and the file sinks.
* ``functions`` -- column expressions (signs, segments, rates, money text).
* ``operators`` -- reusable DataFrame operators: effective-dated and as-of
  joins, wildcard rule matching, pro-rata allocation, double entry.
* ``plans``     -- the payroll computations and the end-to-end jobs.
* ``streaming`` -- incremental ledger totals over a stream of costs.
"""

from paygl.params import ClearingAccounts, RunParameters

__all__ = ["ClearingAccounts", "RunParameters"]
