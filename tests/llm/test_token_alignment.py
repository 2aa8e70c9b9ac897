"""Token alignment against a plain version that compares every pair of tokens of small texts."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from paygl.llm import incidence, token_alignment
from paygl.llm.bpe import byte_letters


def spans(sizes):
    end = 0
    for n in sizes:
        yield end, end + n
        end += n


def plain(texts):
    """Groups, links and corpus counts from byte offsets, token pair by token pair."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_VOCABULARY))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECE_VOCABULARY))
    letters = byte_letters()
    out = []
    for text in texts:
        if not text or "▁" in text:
            out.append(([], [], [], Counter()))
            continue
        a = first.encode(" " + text, add_special_tokens=False).ids
        b = second.encode(text)
        a_spans = list(spans([sum(c in letters for c in first.id_to_token(i)) for i in a]))
        b_spans = list(spans([1 if second.is_byte(i) else len(second.id_to_piece(i).replace("▁", " ").encode()) for i in b]))
        borders = sorted({e for _, e in a_spans} & {e for _, e in b_spans})
        groups, begin = [], 0
        for border in borders:
            groups.append(([i for i, (s, _) in zip(a, a_spans) if begin <= s < border], [i for i, (s, _) in zip(b, b_spans) if begin <= s < border]))
            begin = border
        out.append((a, b, groups, Counter((x, y) for g in groups for x in g[0] for y in g[1])))
    counts = Counter(pair for *_, links in out for pair in links)
    highest = Counter()
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    return [(len(a), len(b), len(groups), links.total(), sum(n for p, n in links.items() if counts[p] == highest[p[0]]),
             sum(n * counts[p] for p, n in links.items()), ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups))
            for a, b, groups, links in out]


@pytest.mark.parametrize("share", [2.0 ** -17, 0.02, 2.0])
def test_alignment_and_corpus_counts_match_all_pairs_of_tokens(spark, monkeypatch, share):
    monkeypatch.setattr(token_alignment, "FREQUENT_SHARE", share)
    monkeypatch.setattr(incidence, "PRODUCT_TERMS", 50)
    rng = random.Random(4)
    texts = ["the cat sat on the mat", None, "", " ", "the cat sat on the mat", "Ärger 漢字 \U0001f600́\x00 end", "a ▁ b",
             "<|endoftext|><s></s><0x41>", "line\r\n\n\ttab  two", "x" * 5000, "aé" * 300,
             "".join(rng.choice("abcXYZ019+/ ") for _ in range(3000))]
    table = spark.createDataFrame([(i % 11, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, n_links string")
    aligned = token_alignment.with_corpus_counts(token_alignment.aligned_texts(table, token_alignment.TokenizerPair.load()))
    got = Counter((r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.alignment) for r in aligned.collect())
    assert got == Counter((i % 11, *row) for i, row in enumerate(plain(texts)))


def test_white_space_of_any_length_has_tokens():
    aligner = token_alignment.Aligner(token_alignment.TokenizerPair.load())
    text = "a" + " " * 1_500_000 + "b"
    ids = aligner.tokens([text])[0][0]
    assert b"".join(aligner.first_bytes[i] for i in ids) == b" " + text.encode()


def test_an_empty_table_aligns_to_an_empty_one(spark):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.with_corpus_counts(token_alignment.aligned_texts(table, token_alignment.TokenizerPair.load())).count() == 0


def test_sparse_products_match_dense_ones(monkeypatch):
    monkeypatch.setattr(incidence, "PRODUCT_TERMS", 7)
    rng = np.random.default_rng(2)
    a, b = rng.integers(0, 3, (9, 12)) * rng.integers(0, 2, (9, 12)), rng.integers(0, 3, (12, 5))

    def sparse(m):
        rows, columns = np.nonzero(m)
        order = rng.permutation(len(rows))
        return incidence.Incidence.of(rows[order], columns[order], m[rows, columns][order], *m.shape)

    def dense(m):
        out = np.zeros((len(m.begins) - 1, m.width), np.int64)
        out[m.rows, m.columns] = m.values
        return out

    assert (dense(sparse(a) @ sparse(b)) == a @ b).all()
    assert (dense(sparse(a).transposed()) == a.T).all()
