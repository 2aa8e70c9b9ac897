"""Double entry: every posting becomes a debit line and a credit line.

A posting is one signed amount with a debit address and a credit address
(each a struct of chart, account, sub-account, object, document and line
tail).  :func:`double_entry` drops postings that round to zero and emits two
journal lines with the absolute rounded amount; a negative amount swaps the
sides, never the addresses.  The two legs come from one ``posexplode`` of a
two-element array, so a posting's legs stay together and no shuffle is
needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paygl.functions.columns import AMOUNT, round_money

# Line tails after column 137: earnings-style lines carry the job class
# (194 characters), summary lines are blank to 186, third-party liability
# lines to 176.
TAIL_JOB = "job"
TAIL_SUMMARY = "summary"
TAIL_SHORT = "short"

ADDRESS = T.StructType([
    T.StructField("chart", T.StringType()),
    T.StructField("account", T.StringType()),
    T.StructField("sub_account", T.StringType()),
    T.StructField("object", T.StringType()),
    T.StructField("document", T.StringType()),
    T.StructField("tail", T.StringType()),
])

POSTING_COLUMNS = (
    "section", "source_key", "step", "category", "debit", "credit", "credit_first",
    "description", "amount", "effective_date", "job_class", "rec_type", "line_type",
    "element_name", "classification_name",
)


def address(chart, account, sub_account, object_, document, tail: str) -> Column:
    """A ledger address struct; plain strings become literals."""
    def c(v):
        if isinstance(v, Column):
            return v.cast("string")
        return F.lit(v).cast("string")
    return F.struct(c(chart).alias("chart"), c(account).alias("account"),
                    c(sub_account).alias("sub_account"), c(object_).alias("object"),
                    c(document).alias("document"), F.lit(tail).alias("tail"))


def posting(section: int, source_key: Column, step: int, category: str | Column, debit: Column,
            credit: Column, description: Column, amount: Column, effective_date: Column,
            job_class: Column | None = None, credit_first: bool = False,
            rec_type: Column | None = None, line_type: Column | None = None,
            element_name: Column | None = None,
            classification_name: Column | None = None) -> list[Column]:
    """The select list of one posting row in the common postings schema."""
    none = F.lit(None).cast("string")
    return [
        F.lit(section).alias("section"),
        source_key.cast("string").alias("source_key"),
        F.lit(step).alias("step"),
        (category if isinstance(category, Column) else F.lit(category)).alias("category"),
        debit.alias("debit"),
        credit.alias("credit"),
        F.lit(credit_first).alias("credit_first"),
        description.cast("string").alias("description"),
        amount.cast(AMOUNT).alias("amount"),
        effective_date.cast("date").alias("effective_date"),
        (job_class if job_class is not None else none).alias("job_class"),
        (rec_type if rec_type is not None else none).alias("rec_type"),
        (line_type if line_type is not None else none).alias("line_type"),
        (element_name if element_name is not None else none).alias("element_name"),
        (classification_name if classification_name is not None else none)
        .alias("classification_name"),
    ]


def double_entry(postings: DataFrame) -> DataFrame:
    """Journal lines: two per posting whose amount does not round to zero.

    Output columns: the posting's section, source_key, step and category,
    ``leg`` (1 and 2 in writing order), the address fields, description,
    ``amount`` (absolute, rounded), ``side`` ('D'/'C'), effective_date and
    job_class.
    """
    rounded = round_money(F.col("amount"))
    positive = rounded >= 0
    debit_leg = F.struct(F.col("debit").alias("addr"),
                         F.when(positive, "D").otherwise("C").alias("side"))
    credit_leg = F.struct(F.col("credit").alias("addr"),
                          F.when(positive, "C").otherwise("D").alias("side"))
    legs = F.when(F.col("credit_first"), F.array(credit_leg, debit_leg)).otherwise(
        F.array(debit_leg, credit_leg))
    lines = (postings.filter(rounded != 0)
             .select("section", "source_key", "step", "category", "description",
                     F.abs(rounded).alias("amount"), "effective_date", "job_class",
                     F.posexplode(legs).alias("pos", "leg_struct")))
    return lines.select(
        "section", "source_key", "step", "category",
        (F.col("pos") + 1).cast("int").alias("leg"),
        F.col("leg_struct.addr.chart").alias("chart"),
        F.col("leg_struct.addr.account").alias("account"),
        F.col("leg_struct.addr.sub_account").alias("sub_account"),
        F.col("leg_struct.addr.object").alias("object"),
        F.col("leg_struct.addr.document").alias("document"),
        "description", "amount",
        F.col("leg_struct.side").alias("side"),
        "effective_date", "job_class",
        F.col("leg_struct.addr.tail").alias("tail"),
    )
