"""Spans of likely secrets in texts: known forms, and tokens that pass tests of randomness.

Everything is a column expression.  A candidate token is any long run of key
characters.  Its encoding is inferred (base 16, 32 or 64), and three
tests ask whether it could be random: a chi-squared test of its letters against
the encoding's alphabet, the runs of digits, capitals and small letters, and the
correlation of neighbours.  How unlikely the number of runs would be in ordinary
identifiers gives a probability, and the false-discovery rate is controlled over
all tokens of about the same length in the corpus.
"""

from __future__ import annotations

import math
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Pattern, capturing group whose length counts, and least length, by kind.
#: Assignments are tried only at letters that their names begin with.
KNOWN_FORMS = {
    "assign": (r"""(?=[AaPpSsTt])(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
#: Characters listed one by one are tested by a single lookup, ranges one after the other.
_KEY = f"{ascii_letters}{digits}+/_=-"
#: Runs of 12 and more: shorter ones can't reach the evidence that a corpus of a few million tokens asks for.
RANDOM_TOKEN = rf"(?<![{_KEY}])[{_KEY}]{{12,}}"
#: Letters of one kind, or a capital first: never evidence of a key, so only the other tokens are looked for again.
ORDINARY_WORD = "[A-Z]?[a-z]+"
UNUSUAL_TOKEN = rf"(?<![{_KEY}])(?!{ORDINARY_WORD}(?![{_KEY}]))[{_KEY}]{{12,}}"
#: Share of wrong finds among the random tokens, and how often neighbours in ordinary identifiers differ in kind.
FALSE_DISCOVERIES = 0.01
ORDINARY_CHANGES = 0.15


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Start, end, and captured text of all matches, from left to right; ends are exclusive."""
    # Each of these searches the whole text.
    parts = [F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole")]
    if group:
        parts.append(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    value = "value" if group else "whole"
    walked = F.aggregate(
        F.arrays_zip(*parts),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("found")),
        lambda a, m: F.struct(
            (a["at"] + F.length(m["gap"]) + F.length(m["whole"])).alias("at"),
            F.concat(a["found"], F.array(F.struct(
                (a["at"] + F.length(m["gap"])).alias("start"),
                (a["at"] + F.length(m["gap"]) + F.length(m["whole"])).alias("end"), m[value].alias("value")))).alias("found")))
    # The text after the last match has a gap but no match.
    found = F.filter(walked["found"], lambda m: m["end"].isNotNull())
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return F.when(text.rlike(pattern), found).otherwise(none)


def _known(text: Column, kind: str) -> Column:
    pattern, group, least = KNOWN_FORMS[kind]
    # Whole runs of one class can be matched by their least length at once; assignments must match first, then be measured.
    if group == 0:
        pattern = f"{pattern[:-1]}{{{least - pattern.count('AKIA') * 4},}}"
    return F.filter(matches(text, pattern, group), lambda m: F.length(m["value"]) >= least)


def _spans(found: Column, kind: str) -> Column:
    """Start, place in the order of kinds, kind and end, which sort by start and then by kind."""
    place = [*KNOWN_FORMS, "random"].index(kind)
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(place).alias("place"), F.lit(kind).alias("kind"), m["end"].alias("end")))


def evidence(token: Column) -> Column:
    """Minus log10 of the chance of a token's changes of kind in an ordinary identifier; 0 if it fails a test of randomness."""
    n = F.length(token)
    letters = F.split(token, "")
    codes = F.transform(letters, F.ascii)
    kinds = F.translate(token, "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", "0" * 10 + "A" * 26 + "a" * 26)
    changes = n - F.length(F.regexp_replace(kinds, r"(.)\1+", "$1"))
    changes = (n - 1 - changes) / (n - 1)
    alphabet = F.when(token.rlike("^[0-9a-fA-F]+$"), 16).when(token.rlike("^[A-Z2-7]+=*$"), 32).otherwise(64)
    squares = F.aggregate(F.array_distinct(letters), F.lit(0.0),
                          lambda a, c: a + F.pow(n - F.length(F.replace(token, c, F.lit(""))), 2))
    uniform = (alphabet * squares / n - n - (alphabet - 1)) / F.sqrt(2.0 * (alphabet - 1))
    mean = F.aggregate(codes, F.lit(0.0), lambda a, c: a + c) / n
    # Inside a lambda the mean would be worked out again for every character.
    offsets = F.zip_with(codes, F.array_repeat(mean, n), lambda c, m: c - m)
    spread = F.aggregate(offsets, F.lit(0.0), lambda a, d: a + F.pow(d, 2))
    lagged = F.aggregate(F.zip_with(F.slice(offsets, 1, n - 1), F.slice(offsets, 2, n - 1), lambda a, b: a * b),
                         F.lit(0.0), lambda a, c: a + c)
    ordinary = F.lit(ORDINARY_CHANGES)
    distance = (changes * F.log(changes / ordinary)
                + F.when(changes < 1, (1 - changes) * F.log((1 - changes) / (1 - ordinary))).otherwise(0.0))
    random = (uniform < 3) & (F.abs(lagged) < 3 * spread / F.sqrt(n)) & (changes > ordinary)
    # Ordinary words need no arithmetic to fail.
    return F.when(token.rlike(f"^{ORDINARY_WORD}$"), 0.0).when(random, (n - 1) * distance / math.log(10)).otherwise(0.0)


def length_class(start: Column, end: Column) -> Column:
    return F.floor(F.log2((end - start).cast("double"))).cast("int")


def evidence_needed(tokens: DataFrame, rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """For each length class the least evidence that keeps the share of false discoveries below rate.

    tokens: columns length_class and evidence.  The evidence is counted in
    tenths, so the ranking over the whole corpus works on a small table.
    """
    tenths = F.least(F.floor(F.col("evidence") * 10), F.lit(3000)).cast("int")
    counts = tokens.groupBy("length_class", tenths.alias("tenths")).agg(F.count("*").alias("n"))
    group = Window.partitionBy("length_class")
    ranked = (counts.withColumn("found", F.sum("n").over(group.orderBy(F.desc("tenths"))))
              .withColumn("all", F.sum("n").over(group)))
    return (ranked.where(F.col("all") * F.pow(F.lit(10.0), -F.col("tenths") / 10) <= rate * F.col("found"))
            .groupBy("length_class").agg((F.min("tenths") / 10).alias("needed")))


def with_secrets(docs: DataFrame, column: str = "text") -> DataFrame:
    """Rows of docs with `secrets`: an array of start, kind and end (code points, exclusive), by start.

    Kinds are those of KNOWN_FORMS and `random`, which never overlaps them.  NULL
    counts as empty.  An earlier column of that name is replaced.  Repeated
    rows each have their spans, and an empty table gives an empty one.
    """
    text = F.coalesce(F.col(column), F.lit(""))
    # All tokens count for the thresholds, whatever their place; places are worked out only for those that can pass.
    token = F.col("token")
    found = docs.select(F.explode(F.regexp_extract_all(text, F.lit(RANDOM_TOKEN), F.lit(0))).alias("token")).select(
        length_class(F.lit(0), F.length(token)).alias("length_class"), evidence(token).alias("evidence"))
    # One number for each power of two that a token's length can reach.
    needed = {r.length_class: r.needed for r in evidence_needed(found).collect()}
    tokens = F.transform(matches(text, UNUSUAL_TOKEN), lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), length_class(m["start"], m["end"]).alias("length_class"),
        evidence(m["value"]).alias("evidence")))
    known = F.concat(*(_spans(_known(text, kind), kind) for kind in KNOWN_FORMS))

    def significant(token: Column) -> Column:
        chosen = F.lit(False)
        for size, least in needed.items():
            chosen = chosen | ((token["length_class"] == size) & (token["evidence"] >= least))
        return chosen

    rows = docs.select(F.struct("*").alias("doc"), known.alias("known"), F.filter(tokens, significant).alias("random"))
    random = _spans(F.filter(
        "random", lambda t: ~F.exists("known", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"]))), "random")
    return rows.select(*(F.col(f"doc.`{c}`") for c in docs.columns if c != "secrets"),
                       F.array_sort(F.concat("known", random)).alias("secrets"))


def scanned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts by known form, a digest of the known spans, and all spans."""
    found = with_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
