"""Effective-dated (type-2) joins, as-of lookups and history checks.

Dated tables carry inclusive ``effective_start_date`` / ``effective_end_date``
bounds.  A fact row picks the dimension version valid on its own date: every
join here keeps an equality on the business key and adds the date test as a
residual predicate, so Spark plans a hash or sort-merge join on the key (or a
broadcast when the dimension is small by its statistics), never a Cartesian
product.  A gap in the history drops the fact row; overlapping versions
repeat it -- callers that must not lose or multiply rows check the history
first with :func:`history_gaps` / :func:`history_overlaps`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = "effective_start_date"
END = "effective_end_date"


def covers(date: Column, start: Column, end: Column) -> Column:
    """Inclusive bounds: start <= date <= end."""
    return (start <= date) & (date <= end)


def snapshot(dim: DataFrame, as_of, start: str = START, end: str = END) -> DataFrame:
    """Versions in force on one date (a literal date or a date string)."""
    d = F.lit(as_of).cast("date")
    return dim.filter(covers(d, F.col(start), F.col(end)))


def prefixed(df: DataFrame, prefix: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Project ``cols`` (default all) renamed with ``prefix``, to keep join sides apart."""
    cols = list(cols) if cols is not None else df.columns
    return df.select(*[F.col(c).alias(prefix + c) for c in cols])


def history_overlaps(df: DataFrame, table_name: str, key: str, start: str = START,
                     end: str = END) -> DataFrame:
    """Ordered pairs of versions of one key whose inclusive ranges intersect.

    A first pass with two per-key window aggregates (running maximum end of
    earlier versions and the next start) keeps only versions that take part
    in some overlap; only those enter the pairing self-join, so clean
    histories never pair versions at all.
    """
    w = Window.partitionBy(key).orderBy(start, end)
    flagged = df.select(
        F.col(key).cast("long").alias("key_id"), F.col(start).alias("s"), F.col(end).alias("e"),
        F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("prev_max_end"),
        F.lead(start).over(w).alias("next_start"),
        F.row_number().over(w).alias("rn"),
    ).filter((F.col("prev_max_end") >= F.col("s")) | (F.col("next_start") <= F.col("e")))
    a = prefixed(flagged, "a_", ["key_id", "s", "e", "rn"])
    b = prefixed(flagged, "b_", ["key_id", "s", "e", "rn"])
    pairs = a.join(b, on=[a["a_key_id"] == b["b_key_id"], a["a_rn"] < b["b_rn"],
                          b["b_s"] <= a["a_e"]], how="inner")
    return pairs.select(
        F.lit(table_name).alias("table_name"),
        F.col("a_key_id").alias("key_id"),
        F.col("a_s").alias("first_start"), F.col("a_e").alias("first_end"),
        F.col("b_s").alias("second_start"), F.col("b_e").alias("second_end"),
        (F.datediff(F.least("a_e", "b_e"), F.greatest("a_s", "b_s")) + 1)
        .cast("int").alias("overlap_days"),
    )


def history_gaps(df: DataFrame, table_name: str, key: str, start: str = START,
                 end: str = END) -> DataFrame:
    """Uncovered stretches between consecutive versions of one key.

    For each version, the latest end among versions that start strictly
    earlier is a range-frame window maximum; a start more than one day after
    it opens a gap.
    """
    day = F.datediff(F.col(start), F.lit("1970-01-01").cast("date"))
    w = (Window.partitionBy(key).orderBy(day)
         .rangeBetween(Window.unboundedPreceding, -1))
    prev = df.select(
        F.col(key).cast("long").alias("key_id"), F.col(start).alias("s"),
        F.max(end).over(w).alias("prev_end"),
    )
    return (prev.filter(F.col("s") > F.date_add(F.col("prev_end"), 1))
            .select(F.lit(table_name).alias("table_name"), "key_id",
                    F.date_add(F.col("prev_end"), 1).alias("gap_start"),
                    F.date_sub(F.col("s"), 1).alias("gap_end")))
