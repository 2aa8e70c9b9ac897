"""Embedding operators against all pairs, the packed sequences, and web archives against an exact round trip."""

import base64
import hashlib

import numpy as np
from pyspark.sql import functions as F

from paygl.llm import embedding_groups, vector_search, warc
from paygl.llm.elias_fano import EliasFano
from paygl.llm.shared import Workspace


def vectors(spark):
    """Clusters of near copies, exact copies, and rows that have no direction."""
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((60, 16))
    rows = np.concatenate([centres, centres[:20] + 0.1 * rng.standard_normal((20, 16)), centres[:5]]).astype(np.float32)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0] * 3]
    data = [(i, x.tolist()) for i, x in enumerate(rows)] + [(1000 + i, x) for i, x in enumerate(odd)]
    return rows.astype(np.float64), spark.createDataFrame(data, "vec_id long, embedding array<float>")


def test_near_duplicates_match_all_pairs(spark):
    rows, table = vectors(spark)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    root = np.arange(len(rows))
    for _ in rows:
        root = np.array([root[n].min() for n in near])
    got = {r.vec_id: r for r in embedding_groups.near_duplicate_vectors(table).collect()}
    assert len(got) == len(rows) + 6
    for i in range(len(rows)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (near[i].sum() - 1, root[i], root[i] == i)
    assert all(got[1000 + i].n_links == 0 and got[1000 + i].kept for i in range(6))
    assert embedding_groups.near_duplicate_vectors(table.limit(0)).count() == 0


def test_vectors_of_each_length_are_grouped_and_busy_cells_cut(spark, monkeypatch):
    monkeypatch.setattr(embedding_groups, "BLOCK_ROWS", 16)
    monkeypatch.setattr(embedding_groups, "CELL_ROWS", 40)
    rng = np.random.default_rng(2)
    # Most long vectors lie close together, so that one cell holds many of them.
    centre = rng.standard_normal(12)
    groups = {0: np.concatenate([centre + 0.25 * rng.standard_normal((300, 12)), rng.standard_normal((100, 12))]),
              5000: np.concatenate([rng.standard_normal((30, 5))] * 2), 6000: np.array([[1.0], [2.0], [-1.0]])}
    data = [(start + i, x.tolist()) for start, rows in groups.items() for i, x in enumerate(rows)]
    table = spark.createDataFrame([*data, (None, [1.0] * 12)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in embedding_groups.near_duplicate_vectors(table).collect()}
    assert len(got) == len(data) + 1 and got[None].n_links == 0
    missed = total = 0
    for start, rows in groups.items():
        unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
        links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
        found = np.array([got[start + i].n_links for i in range(len(rows))])
        assert (found <= links).all()
        missed, total = missed + (links - found).sum(), total + links.sum()
        if start:
            assert (found == links).all()
    assert missed <= 0.01 * total


def test_visited_cells_hold_near_vectors_on_large_grids():
    rng = np.random.default_rng(4)
    rows = rng.standard_normal((3000, 8))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    books = rows[:90, :4], rows[90:180, 4:]
    for cosine, least in ((0.9, 1), (-0.6, 4097)):
        visits = embedding_groups.visits_needed(rows, books, cosine)
        assert least <= visits <= 8100
        asked, aside = rows[1:1000:2], rng.standard_normal((500, 8))
        aside -= (aside * asked).sum(axis=1, keepdims=True) * asked
        near = cosine * asked + np.sqrt(1 - cosine ** 2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
        visited = embedding_groups.nearest_cells(asked, books, visits)
        assert (visited == embedding_groups.nearest_cells(near, books, 1)).any(axis=1).mean() > 0.95


def test_copies_rank_by_id(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 8)
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 3000)
    rng = np.random.default_rng(3)
    one = rng.standard_normal(16).tolist()
    others = rng.standard_normal((500, 16)).tolist()
    data = [(i, others[i // 20] if i % 20 == 3 else one) for i in range(10_000)] + [(0, one), (0, [9.0] * 16)]
    table = spark.createDataFrame(data, "vec_id long, embedding array<double>").repartition(7)
    got: dict = {}
    for r in vector_search.nearest_vectors(table, F.col("vec_id") % 500 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    copies = [i for i, x in data[1:10_000] if x is one]
    kept = min(one, [9.0] * 16) is one
    for query in range(500, 10_000, 500):
        first = [0, *copies] if kept else copies
        assert got[query] == [i for i in first if i != query][:5]
    assert vector_search.nearest_vectors(table.limit(0), F.col("vec_id") % 500 == 0).count() == 0


def test_nearest_vectors_match_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 8)
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 40)
    rows, table = vectors(spark)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    got: dict = {}
    for r in vector_search.nearest_vectors(table, F.col("vec_id") % 7 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    for q in range(0, len(rows), 7):
        cosine = np.round(unit @ unit[q], 12)
        cosine[q] = -9
        assert got[q] == np.lexsort((np.arange(len(rows)), -cosine))[:5].tolist()


def test_packed_sequences_read_back_and_find_successors():
    values = np.sort(np.random.default_rng(3).integers(0, 1 << 40, 5000))
    packed = EliasFano.of(values)
    places = np.arange(len(values))
    assert (packed.at(places) == values).all()
    asked = values[::7] + 1
    found = packed.successor(asked, np.zeros(len(asked), np.int64), np.full(len(asked), len(values)))
    assert (found == np.searchsorted(values, asked)).all()


def test_archives_give_back_every_payload(spark, monkeypatch):
    monkeypatch.setattr(warc, "CHUNK", 1000)
    pages = [(1, "http://a.example/é x", "<p>é</p>" * 900), (2, None, None), (3, "u", ""), (4, "u", "same"), (5, "u", "same"), (6, "u", "a\r\n\r\nb"), (None, "u", "none")]
    workspace = Workspace(spark, "archive-test")
    archives = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), workspace)
    chunks = warc.read_archives(archives, workspace).collect()
    for page_id, url, html in pages:
        own = sorted((r for r in chunks if r.page_id == page_id), key=lambda r: r.chunk_no)
        payload = (html or "").encode()
        last = own[-1]
        assert last.is_last and last.url == url and last.payload_bytes == len(payload)
        assert last.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        revisit = {2: 3, 4: 5}.get(page_id)
        assert (last.record_type, last.refers_to) == (("revisit", revisit) if revisit else ("response", None))
        assert revisit or b"".join(r.payload for r in own) == payload
        assert page_id != 1 or len(own) > 5
