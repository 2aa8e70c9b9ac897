"""Text operators against brute-force versions and exact round trips, on small rows with odd ones among them.

All texts, credentials and insults here are made up for the tests.
"""

import math
import random
import re
from string import ascii_letters

import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paygl.llm import bpe, language_model, line_dedup, mixture, ngram_join, secret_scan, toxicity

WORDS = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "tu") for b in ("re", "so", "ny") for c in ("", "st", "nd", "l")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_token_ids_and_decoded_text_match_the_tokenizers_library(docs):
    path = bpe.tokenizer_file()
    library, vocabulary = Tokenizer.from_file(path), bpe.Vocabulary.load(path)
    texts = [None, "", "  \n", "it's We'LL 123", "aaaa ahahahah !!!???", "<|endoftext|> after <|startoftext|>", "ΑΣ Ärger é 漢字 ½",
             "x" * 3000, prose(1, 2000), prose(1, 2000)]
    table = docs(list(enumerate(texts))).withColumnRenamed("source", "token_ids")  # a clashing name
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(table, vocabulary), vocabulary).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].token_ids == ids
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode(docs([(1, "a")]).limit(0), vocabulary).count() == 0


def test_similar_documents_match_all_pairs(docs):
    base = prose(3, 120).split()
    texts = [" ".join(base), " ".join(base), " ".join(base[:60] + ["other"] + base[61:]), " ".join(base[:60]), prose(4, 120),
             None, " ", "two words", "Two\twords", *(" ".join(base[:i] + ["x"] + base[i + 1:]) for i in range(10, 40))]
    rows = list(enumerate(texts, 10))
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    root[b] = min(root[a], root[b])
    got = ngram_join.similar_documents(docs(rows), 3, 90).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(i, len(s), root[i]) for i, s in sets.items()}
    assert len(got) == len(rows)


def test_large_groups_are_cut_into_tiles_without_losing_links(docs, monkeypatch):
    monkeypatch.setattr(ngram_join, "TILE_NGRAMS", 500)
    base = prose(5, 100).split()
    rows = [(i, " ".join(base[:i] + ["x"] + base[i + 1:])) for i in range(30)]
    assert {r.component_id for r in ngram_join.similar_documents(docs(rows), 3, 90).collect()} == {0}


def test_repeated_passages_go_from_later_documents_only(docs):
    passage = "\n".join(prose(i, 12) for i in range(5))
    rows = [(1, "own first line\n" + passage), (2, "short\n" + passage + "\nown last line"), (3, passage), (4, prose(9, 80)), (5, None), (6, ""),
            (7, "short\n" + "\n".join(reversed(passage.split("\n"))))]
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_passages(docs(rows)).collect()}
    assert got == {1: rows[0][1], 2: "short\nown last line", 4: rows[3][1], 5: None, 6: "", 7: rows[6][1]}


def test_every_copy_of_a_repeated_passage_goes(docs):
    passage = prose(1, 30)
    rows = [(1, passage), (2, f"{passage}\nown line\n{passage}\nanother line")]
    assert {r.doc_id: r.text for r in line_dedup.without_repeated_passages(docs(rows)).collect()} == {1: passage, 2: "own line\nanother line"}


def test_passages_that_begin_and_end_within_lines_go(docs):
    passage = prose(1, 20) + "\n" + prose(2, 4) + "\n" + prose(3, 20)
    rows = [(1, f"one {passage} two\nthree"), (2, f"four\nfive {passage} six\n  seven"), (3, "eight " + " ".join(prose(1, 20).split()) + " nine")]
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_passages(docs(rows)).collect()}
    assert got == {1: rows[0][1], 2: "four\nfive six\n  seven", 3: rows[2][1]}


def test_no_repeated_run_of_words_is_left_or_taken_too_many(docs):
    rng = random.Random(8)
    pieces = [prose(100 + i, rng.randint(10, 60)).split() for i in range(12)]
    texts = [" ".join(w for _ in range(rng.randint(1, 9)) for w in rng.choice(pieces)) for _ in range(60)]
    texts += [texts[3], texts[3], " ".join(["again"] * 400), " ".join(["again"] * 90)]
    seen: set = set()
    expected = {}
    for i, text in enumerate(texts):
        words = text.split()
        runs = [tuple(words[k:k + 25]) for k in range(len(words) - 24)]
        gone = {k + j for k, run in enumerate(runs) if run in seen for j in range(25)}
        seen.update(runs)
        if len(gone) < len(words):
            expected[i] = " ".join(w for k, w in enumerate(words) if k not in gone)
    table = docs([(i, text, f"s{i}") for i, text in enumerate(texts)]).withColumnsRenamed({"source": "name"})
    got = line_dedup.without_repeated_passages(table.union(table.where("doc_id = 0"))).collect()
    assert {r.doc_id: " ".join(r.text.split()) for r in got} == expected and len(got) == len(expected) + 1
    assert all(r.name == f"s{r.doc_id}" for r in got)
    assert line_dedup.without_repeated_passages(table.limit(0)).count() == 0


def test_poisson_mixture_has_the_target_shares_and_is_repeatable(docs):
    rows = [(i, prose(i, 20), "large" if i % 10 else None) for i in range(3000)]
    mixed = mixture.mixed(docs(rows), {"large": 1.0, None: 1.0})
    once, again = (sorted((r.doc_id, r.source or "") for r in mixed.collect()) for _ in range(2))
    assert once == again
    assert abs(sum(s == "" for _, s in once) / len(once) - 0.5) < 0.05
    assert abs(len(once) - 3000) < 300
    assert {r.doc_id for r in mixture.mixed(docs(rows), {"large": 1.0}).select("doc_id").collect()} <= {i for i in range(3000) if i % 10}
    assert mixture.mixed(docs([(1, "a")]).limit(0)).count() == 0


def test_secrets_match_regular_expressions_and_random_tokens_are_added(docs):
    random_token = "q7Zr4TnB1xKd9LmW3vPy8HcS5jGf2RtQ"
    texts = ["PassWord = 'abc12345' x", "é token:token:abcdefgh", f"key {'AKIA' + 'Q7' * 10} {'0a1b2c' * 5}", f"value {random_token} end", None, "",
             "see 2024-01-01-report-final-version", "api_key=short api_key= longer99"]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secret_scan.with_secrets(docs(list(enumerate(texts)))).collect()}
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for i, text in enumerate(texts):
        text = text or ""
        expected = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 6]
        assert [s for s in found[i] if s[0] == "assign"] == expected
    assert [s[0] for s in found[2]] == ["access", "hex"]
    assert found[3] == [("random", 6, 6 + len(random_token))]
    assert found[6] == []


def test_random_keys_are_told_from_ordinary_tokens(docs):
    # Made-up keys, the longer ones of letters only.
    rng = random.Random(7)
    keys = ["".join(rng.choices(letters, k=n)) for letters, n in ((ascii_letters + "0123456789+/", 24), (ascii_letters, 40), (ascii_letters, 64))]
    plain = ["internationalisation", "IllegalArgumentException", "well-known-long-phrase", "__________________", "snake_case_identifier_name"]
    rows = [(i, f"{word} before {word} after") for i, word in enumerate(plain * 20)] + [(1000 + i, f"put {key} there") for i, key in enumerate(keys)]
    table = docs([*rows, rows[0]]).withColumnsRenamed({"source": "_known"}).selectExpr("*", "1 AS random", "2 AS doc", "3 AS `a.b`")
    found = secret_scan.with_secrets(table).collect()
    assert len(found) == len(rows) + 1 and found[0].asDict().keys() == {*table.columns, "secrets"}
    for r in found:
        expected = [("random", 4, 4 + len(keys[r.doc_id - 1000]))] if r.doc_id >= 1000 else []
        assert [(s.kind, s.start, s.end) for s in r.secrets] == expected
    assert secret_scan.with_secrets(table.limit(0)).count() == 0


def test_matches_are_placed_with_one_search_for_each_part(docs):
    texts = ["xyaxyxz", "é xy", "a", "", None, "xyxy "]
    table = docs(list(enumerate(texts)))
    for group, searches in ((0, 1), (1, 2)):
        found = table.select("doc_id", secret_scan.matches(F.col("text"), "x(y|z)", group).alias("found"))
        assert found._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == searches
        for r in found.collect():
            expected = [(*m.span(), m[group]) for m in re.finditer("x(y|z)", texts[r.doc_id] or "")]
            assert [tuple(m) for m in r.found] == expected


def test_unusual_tokens_are_all_but_ordinary_words():
    rng = random.Random(5)
    texts = ["".join(rng.choices("aaaaaabcXY09-_ .", k=rng.randrange(60))) for _ in range(3000)] + ["Internationally-", "internationally", "aInternationally"]
    for text in texts:
        every = [m.span() for m in re.finditer(secret_scan.RANDOM_TOKEN, text) if not re.fullmatch("[A-Z]?[a-z]+", m[0])]
        assert [m.span() for m in re.finditer(secret_scan.UNUSUAL_TOKEN, text)] == every


def test_evidence_of_a_token_works_out_its_mean_once(docs):
    # Made-up keys; the formula here is the plain one.
    rng = random.Random(8)
    tokens = ["".join(rng.choices(ascii_letters + "0123456789+/", k=n)) for n in (12, 16, 25, 64, 300) for _ in range(10)] + ["a-" * 9, "Z" * 20]
    token = secret_scan.evidence(F.col("text"))
    table = docs(list(enumerate(tokens))).select("text", token.alias("evidence"))
    assert "array_repeat" in table._jdf.queryExecution().optimizedPlan().toString()
    for r in table.collect():
        t, n = r.text, len(r.text)
        codes = [ord(c) for c in t]
        mean = sum(codes) / n
        spread = sum((c - mean) ** 2 for c in codes)
        lagged = sum((a - mean) * (b - mean) for a, b in zip(codes, codes[1:]))
        kind = ["0" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c for c in t]
        changes = sum(a != b for a, b in zip(kind, kind[1:])) / (n - 1)
        alphabet = 16 if re.fullmatch("[0-9a-fA-F]+", t) else 32 if re.fullmatch("[A-Z2-7]+=*", t) else 64
        uniform = (alphabet * sum(t.count(c) ** 2 for c in set(t)) / n - n - (alphabet - 1)) / math.sqrt(2 * (alphabet - 1))
        expected = 0.0
        if uniform < 3 and abs(lagged) < 3 * spread / math.sqrt(n) and changes > 0.15:
            expected = changes * math.log(changes / 0.15) + ((1 - changes) * math.log((1 - changes) / 0.85) if changes < 1 else 0)
        assert math.isclose(r.evidence, expected * (n - 1) / math.log(10), rel_tol=1e-9, abs_tol=1e-12)


def ordered_prose(seed: int, n: int) -> str:
    """Words that mostly follow one another in a fixed order."""
    rng, at, out = random.Random(seed), seed % len(WORDS), []
    for _ in range(n):
        at = (at + 1) % len(WORDS) if rng.random() < 0.8 else rng.randrange(len(WORDS))
        out.append(WORDS[at])
    return " ".join(out)


def test_text_probabilities_use_exact_counts_and_beat_them_on_held_out_texts(docs):
    rows = [(i, ordered_prose(i, 60) + f" rare{i % 40}") for i in range(60)] + [(100, None), (101, "")]
    rows.append(rows[1])
    got = language_model.text_probabilities(docs(rows), F.col("doc_id") % 5 == 0).collect()
    assert len(got) == len(rows)
    counts: dict = {}
    for i, text in rows:
        if i % 5:
            for w in [*(text or "").split(), None]:
                counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    by_id = {i: [*(text or "").split(), None] for i, text in rows}
    for r in got:
        words = by_id[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        expected = sum(math.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in words)
        assert abs(r.base_score - expected) < 1e-8 * max(1, abs(expected))
    held_out = [r for r in got if r.doc_id % 5 == 0]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_toxicity_generalises_to_inserted_characters():
    rng = random.Random(2)
    insults = ["blorgface", "vixnut", "drumpkopf"]
    texts = [prose(i, 40) for i in range(300)]
    labels = [int(i % 4 == 0) for i in range(300)]
    texts = [f"{t} {rng.choice(insults)} {rng.choice(insults)}" if y else t for t, y in zip(texts, labels)]
    model = toxicity.train(texts + [None], labels + [0])
    scores = model.score(pa.array([prose(999, 3000), "you b.l.o.r.g.f.a.c.e", "VIXNUT!", "drummpkopf", None, "", "12 !!"]))
    assert (scores[1:4] >= 0.7).all()
    assert scores[0] < 0.7 and (scores[4:] == 0).all()
    assert (toxicity.train(["a"], [0]).score(pa.array(["a"])) == 0).all()
