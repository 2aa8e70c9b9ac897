"""Sparse incidence matrices in compressed rows, and their products row by row."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Terms of a product that are held at once; a single row with more is held whole.
PRODUCT_TERMS = 1 << 22


@dataclass(frozen=True)
class Incidence:
    """Row i has values[begins[i]:begins[i+1]] in the columns of the same range, in ascending order."""

    begins: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of(cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int, width: int) -> Incidence:
        """The matrix of entries in any order; entries of one place add up."""
        place = rows.astype(np.int64) * width + columns
        if np.any(place[1:] < place[:-1]):
            order = np.argsort(place, kind="stable")
            place, values = place[order], values[order]
        heads = np.flatnonzero(np.append(True, place[1:] != place[:-1])[:len(place)])
        totals = np.add.reduceat(values, heads) if len(heads) else np.zeros(0, np.int64)
        rows, columns = np.divmod(place[heads], max(width, 1))
        return cls(np.append(0, np.cumsum(np.bincount(rows, minlength=height))), columns, totals, width)

    @property
    def rows(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.begins) - 1), np.diff(self.begins))

    def transposed(self) -> Incidence:
        return Incidence.of(self.columns, self.rows, self.values, self.width, len(self.begins) - 1)

    def __matmul__(self, other: Incidence) -> Incidence:
        """Each row of the product adds up the other matrix's rows at this row's entries, times their values."""
        height = len(self.begins) - 1
        lengths = np.diff(other.begins)[self.columns]
        terms = np.append(0, np.cumsum(lengths))
        done, parts = 0, []
        while done < height:
            end = int(np.searchsorted(terms[self.begins], terms[self.begins[done]] + PRODUCT_TERMS, side="right")) - 1
            end = min(max(end, done + 1), height)
            own = slice(self.begins[done], self.begins[end])
            count = lengths[own]
            at = np.repeat(other.begins[self.columns[own]] - (terms[own] - terms[self.begins[done]]), count) + np.arange(count.sum())
            rows = np.repeat(np.repeat(np.arange(end - done), np.diff(self.begins[done:end + 1])), count)
            parts.append(Incidence.of(rows, other.columns[at], np.repeat(self.values[own], count) * other.values[at], end - done, other.width))
            done = end
        if len(parts) == 1:
            return parts[0]
        sizes = np.concatenate([np.zeros(1, np.int64), *(np.diff(p.begins) for p in parts)])
        none = np.zeros(0, np.int64)
        return Incidence(np.cumsum(sizes), np.concatenate([none, *(p.columns for p in parts)]),
                         np.concatenate([none, *(p.values for p in parts)]), other.width)
