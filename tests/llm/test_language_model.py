"""Text probabilities against a brute-force n-gram model on made-up texts."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paygl.llm import language_model


def _brute_scores(texts, held_out):
    tokens = {i: [*text.split(), None] for i, text in texts.items()}
    grams = Counter(tuple(t[i:i + k]) for d, t in tokens.items() if not held_out(d) for k in (1, 2, 3) for i in range(len(t) - k + 1))
    total = sum(n for g, n in grams.items() if len(g) == 1)
    words = sum(len(g) == 1 for g in grams)
    followers = Counter(g[:-1] for g in grams)

    def share(gram):
        if len(gram) == 1:
            return (grams[gram] - 0.75) / total if gram in grams else 0.75 * words / total
        context, lower = gram[:-1], share(gram[1:])
        if context not in grams:
            return lower
        return (max(grams[gram] - 0.75, 0) + 0.75 * followers[context] * lower) / grams[context]

    return {d: sum(math.log10(share(tuple(t[max(0, i - 2):i + 1]))) for i in range(len(t))) for d, t in tokens.items()}


def test_every_sequence_counts(spark, monkeypatch):
    # Made-up words: few common ones, and many that occur once or twice.
    pick = random.Random(5)
    texts = {i: " ".join(f"w{int(pick.paretovariate(0.6)) % 9000}" for _ in range(pick.randrange(0, 400))) for i in range(300)}
    monkeypatch.setattr(language_model, "SHARD_TOKENS", 5000)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    rows = language_model.text_probabilities(docs, F.col("doc_id") % 7 == 2).collect()
    assert {r.doc_id: r.score for r in rows} == pytest.approx(_brute_scores(texts, lambda d: d % 7 == 2))


def test_odd_rows(spark, docs):
    rows = [(1, None), (1, None), (2, ""), (3, " \t\n"), (None, "a b a b"), (4, "A b a B"), (4, "A b a B"), (5, "a b " * 40000)]
    table = docs(rows).withColumn("words", F.lit("x")).withColumn("block", F.lit(1))
    found = [r.asDict() for r in language_model.text_probabilities(table, F.col("doc_id") == 4).collect()]
    brute = _brute_scores({i: (t or "").lower() for i, (_, t) in enumerate(rows)}, lambda i: rows[i][0] == 4)
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted([(r["doc_id"], r["n_tokens"]) for r in found], key=key) == sorted([(d, len((t or "").split()) + 1) for d, t in rows], key=key)
    assert {r["doc_id"]: r["score"] for r in found} == pytest.approx({rows[i][0]: s for i, s in brute.items()})
    assert all(r["held_out"] == (r["doc_id"] == 4) and r["n_known"] == r["n_tokens"] for r in found)
    assert language_model.text_probabilities(table.limit(0), F.lit(False)).count() == 0
    assert {r.score for r in language_model.text_probabilities(table, F.lit(True)).collect()} == {0.0}
