"""Groups of near-duplicate embeddings through an inverted multi-index.

Two codebooks, one for each half of the vectors, form a grid of cells.  A vector
lives in the cell of its two nearest codewords and visits the nearest other cells
in the order of their distance, as many as bring vectors at the threshold back
with the recall aimed at.  A pair is found if either visits the other's cell, and
then verified by its cosine.  Vectors of each length have codebooks and cells of
their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygl.llm.components import connected_components
from paygl.llm.shared import Workspace
from paygl.llm.vectors import has_direction, matrix, unit, with_float_entries

#: Vectors of a length that its codebooks are fitted on, about (chosen by hash), and vectors per cell that set the codebooks' size.
SAMPLE_ROWS = 10_000
CELL_ROWS = 1000
#: Share of the pairs at the threshold that one side must find; the other side finds most of the rest.
RECALL = 0.98
#: Vectors that live in a cell, and visitors of it, that one task compares, about.
BLOCK_ROWS = 4096


def codebook(rows: np.ndarray, size: int) -> np.ndarray:
    """Centres of `size` clusters by Lloyd's rounds from evenly drawn rows."""
    centres = rows[np.linspace(0, len(rows) - 1, size).astype(int)].copy()
    for _ in range(10):
        nearest = np.argmin((centres ** 2).sum(1) - 2 * rows @ centres.T, axis=1)
        counts = np.bincount(nearest, minlength=size)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def nearest_cells(rows: np.ndarray, books: tuple[np.ndarray, np.ndarray], most: int) -> np.ndarray:
    """The `most` nearest cells of the grid to each row, nearest first.

    With codewords sorted by distance in each half, the cell of the i-th and j-th can
    be among them only if (i + 1)(j + 1) <= most, as all cells before it on both
    sides are at least as near.
    """
    half = rows.shape[1] // 2
    ranked = []
    for part, book in zip((rows[:, :half], rows[:, half:]), books):
        distance = (part ** 2).sum(1)[:, None] + (book ** 2).sum(1) - 2 * part @ book.T
        order = np.argsort(distance, axis=1, kind="stable")[:, :most]
        ranked.append((order, np.take_along_axis(distance, order, 1)))
    steps = [(i, j) for i in range(ranked[0][0].shape[1]) for j in range(ranked[1][0].shape[1]) if (i + 1) * (j + 1) <= most]
    i, j = np.array(steps).T
    total = ranked[0][1][:, i] + ranked[1][1][:, j]
    chosen = np.argsort(total, axis=1, kind="stable")[:, :most]
    return (np.take_along_axis(ranked[0][0][:, i], chosen, 1) * len(books[1]) + np.take_along_axis(ranked[1][0][:, j], chosen, 1))


def visits_needed(rows: np.ndarray, books: tuple[np.ndarray, np.ndarray], cosine: float) -> int:
    """Cells to visit so that vectors at exactly this cosine, in random directions, are found with RECALL."""
    random = np.random.default_rng(5)
    rows = rows[:: -(-len(rows) // 2000)]
    aside = random.standard_normal(rows.shape)
    aside -= (aside * rows).sum(1, keepdims=True) * rows
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    home = nearest_cells(cosine * rows + math.sqrt(1 - cosine ** 2) * aside, books, 1)[:, 0]
    half = rows.shape[1] // 2
    first, second = ((part ** 2).sum(1)[:, None] + (book ** 2).sum(1) - 2 * part @ book.T
                     for part, book in zip((rows[:, :half], rows[:, half:]), books))
    place = []
    for a, b, cell in zip(first, np.sort(second, axis=1), home):
        i, j = divmod(int(cell), len(books[1]))
        reach = a[i] + second[len(place), j]
        place.append(int(np.searchsorted(b, reach - a + 1e-12, side="right").sum()))
    return max(1, int(np.quantile(place, RECALL, method="higher")))


class Grid(NamedTuple):
    """Codebooks for the two halves of vectors of one length, and the cells that each of them visits."""

    books: tuple[np.ndarray, np.ndarray]
    visits: int


def _fitted(cosine: float):
    def fit(sample: pa.Table) -> pa.Table:
        """The grid of one vector length, from a sample of its vectors."""
        sample = sample.sort_by("id")
        rows = unit(matrix(sample["embedding"]))
        size = min(len(rows), max(1, round(math.sqrt(sample["total"][0].as_py() / CELL_ROWS))))
        half = rows.shape[1] // 2
        books = codebook(rows[:, :half], size), codebook(rows[:, half:], size)
        return pa.table({"length": [rows.shape[1]], "size": [size], "visits": [visits_needed(rows, books, cosine)],
                         "first": [books[0].ravel()], "second": [books[1].ravel()]})

    return fit


def fitted_grids(nodes: DataFrame, cosine: float) -> dict[int, Grid]:
    """A grid for each vector length; codebooks have a codeword for each thousand vectors' square root."""
    totals = nodes.groupBy(F.size("embedding").alias("length")).agg(F.count("*").alias("total"))
    sample = (nodes.select("id", "name_a", "embedding", F.size("embedding").alias("length")).join(totals, "length")
              .where(F.pmod("name_a", "total") < SAMPLE_ROWS).select("length", "total", "id", "embedding"))
    fitted = sample.groupBy("length").applyInArrow(
        _fitted(cosine), "length long, size long, visits long, first array<double>, second array<double>").collect()
    return {r.length: Grid((np.reshape(r.first, (r.size, r.length // 2)), np.reshape(r.second, (r.size, r.length - r.length // 2))), r.visits)
            for r in fitted}


def join_roots(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the trees of all pairs; every place then points at the smallest one of its tree."""
    while True:
        a, b = parent[a], parent[b]
        apart = a != b
        a, b = a[apart], b[apart]
        if not len(a):
            return
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]


def _indexed(grids: dict[int, Grid]):
    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column("embedding"))
            for length in pc.unique(lengths).to_pylist():
                own, (books, visits) = batch.filter(pc.equal(lengths, length)), grids[length]
                step = max(1, min(2000, (1 << 21) // visits))
                for part in (own.slice(i, step) for i in range(0, own.num_rows, step)):
                    cells = nearest_cells(unit(matrix(part.column("embedding"))), books, visits).astype(np.int32)
                    yield pa.record_batch({
                        **{n: part.column(n) for n in ("id", "copies", "embedding")},
                        "cells": pa.ListArray.from_arrays(np.arange(0, cells.size + 1, cells.shape[1], dtype=np.int32), cells.ravel())})

    return index


def _compared(cosine: float):
    def compare(group: pa.Table) -> pa.Table:
        """Links between the residents of a block and its visitors, each pair counted in one cell only."""
        cell = group["cell"][0].as_py()
        ids, copies, lives = (group[n].to_numpy() for n in ("id", "copies", "lives_here"))
        rows, cells = unit(matrix(group["embedding"])), matrix(group["cells"]).astype(np.int64)
        places, roots = np.unique(ids, return_inverse=True)
        parent, links = np.arange(len(places)), np.zeros(len(places), np.int64)
        residents, visitors = np.flatnonzero(lives), np.flatnonzero(~lives)
        for start in range(0, len(visitors), 512):
            guests = visitors[start:start + 512]
            guest, resident = np.nonzero(rows[guests] @ rows[residents].T >= cosine)
            guest, resident = guests[guest], residents[resident]
            home = cells[guest, 0]
            # Two of one cell meet as guest and resident both ways; two of different cells may meet in either.
            counted = np.where(home == cell, ids[guest] > ids[resident],
                               (cell < home) | ~(cells[resident] == home[:, None]).any(axis=1))
            guest, resident = guest[counted], resident[counted]
            links += np.bincount(roots[guest], copies[resident], len(places)).astype(np.int64)
            links += np.bincount(roots[resident], copies[guest], len(places)).astype(np.int64)
            join_roots(parent, roots[guest], roots[resident])
        linked = links > 0
        return pa.table({"id": places[linked], "links": links[linked], "root": places[parent[linked]]})

    return compare


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """One row per row of vectors: vec_id, n_links, component_id and kept.

    n_links counts the other rows whose cosine reaches the threshold, component_id is
    the smallest vec_id reachable by links, and kept marks that one.  Vectors that
    are NULL, empty, zero or not finite link with nothing, and vectors of different
    lengths never meet.  An empty table gives an empty one.
    """
    workspace = Workspace(vectors.sparkSession, "embedding-groups")
    names = ["name_a", "name_b"]
    vectors = with_float_entries(vectors)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(has_direction(), F.col("embedding")).alias("embedding")).select(
        "vec_id", "embedding", *(F.when(F.col("embedding").isNotNull(), F.xxhash64("embedding", F.lit(i))).alias(n)
                                 for i, n in enumerate(names)))
    nodes = workspace.write(rows.where("embedding IS NOT NULL AND vec_id IS NOT NULL").groupBy(*names).agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")), "nodes")
    entries = nodes.schema["embedding"].dataType.simpleString()
    indexed = workspace.write(nodes.select("id", "copies", "embedding").mapInArrow(
        _indexed(fitted_grids(nodes, cosine)), f"id long, copies long, embedding {entries}, cells array<int>"), "index")

    # Both sides of a busy cell are cut into blocks, and each two of them meet in a task of their own.
    length = F.size("embedding").alias("length")
    visits = indexed.select("id", length, F.explode("cells").alias("cell"), F.col("cells")[0].alias("home"))
    parts = visits.groupBy("length", "cell").agg(
        F.ceil(F.count(F.when(F.col("home") == F.col("cell"), 1)) / BLOCK_ROWS).cast("int").alias("blocks"),
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("crowds")).where("blocks > 0")

    def dealt(side: DataFrame, own: str, number: str, other: str, others: str, lives_here: bool) -> DataFrame:
        return (side.join(parts, ["length", "cell"]).withColumn(own, F.pmod(F.xxhash64("id"), F.col(number)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(others) - 1))).withColumn("lives_here", F.lit(lives_here)))

    guests = dealt(indexed.select("*", length, F.explode("cells").alias("cell")), "crowd", "crowds", "block", "blocks", False)
    hosts = dealt(indexed.select("*", length, F.col("cells")[0].alias("cell")), "block", "blocks", "crowd", "crowds", True)
    key = ["length", "cell", "block", "crowd"]
    columns = [*key, "lives_here", "id", "copies", "embedding", "cells"]
    found = workspace.write(guests.select(columns).union(hosts.select(columns)).groupBy(*key).applyInArrow(
        _compared(cosine), "id long, links long, root long"), "links")

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")), workspace)
    described = nodes.select(*names, "id", "copies").join(links, "id", "left").join(components, "id", "left").select(
        *names, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    result = rows.drop("embedding").join(described, names, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def grouped_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of all embeddings with a cosine of 0.9 or more."""
    return near_duplicate_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
