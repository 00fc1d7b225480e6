"""Vector codes against a plain version with Python's whole numbers, on small made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tillstream.llm import vector_codes


def _plain(rows, parts, entries, rounds):
    """(key, label, code, error) of each usable row, and the codebooks."""
    usable = [(k, label, [math.floor(1024 * x) for x in v]) for k, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    size = len(usable[0][2]) // parts
    cut = lambda v: [v[i * size : (i + 1) * size] for i in range(parts)]
    first = sorted(usable, key=lambda row: (row[0], row[2]))[:entries]
    books = [[cut(v)[i] for _, _, v in first] for i in range(parts)]
    nearest = lambda x, book: min((sum((a - b) ** 2 for a, b in zip(x, entry)), i) for i, entry in enumerate(book))
    for _ in range(rounds):
        for i, book in enumerate(books):
            own = {}
            for _, _, v in usable:
                own.setdefault(nearest(cut(v)[i], book)[1], []).append(cut(v)[i])
            books[i] = [[sum(c) // len(own[j]) for c in zip(*own[j])] if j in own else entry for j, entry in enumerate(book)]
    found = []
    for k, label, v in usable:
        best = [nearest(x, book) for x, book in zip(cut(v), books)]
        found.append((k, label, bytes(i for _, i in best), min(sum(d for d, _ in best), (1 << 63) - 1)))
    return sorted(found, key=str), books


def _rows(large: list[float]) -> list[tuple]:
    random.seed(4)
    rows = [(i, [random.gauss(i % 5, 0.2) for _ in range(8)], i % 3 or None) for i in range(300)]
    rows += [(400, None, 1), (401, [1.0] * 7 + [float("nan")], 1), (402, [1.0] * 7 + [None], 1), (403, [float("inf")] * 8, 1)]
    return rows + [rows[7], (7, [0.5] * 8, 2), rows[9], *[(500 + i, [x] * 8, 0) for i, x in enumerate(large)]]


@pytest.mark.parametrize("large", [[], [1e9, 1e9 + 1, -1e30, 3e38]])
def test_codes_equal_the_plain_version(spark, large, monkeypatch):
    monkeypatch.setattr(vector_codes, "CHUNK", 100)
    rows = _rows(large)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    found = vector_codes.compress_vectors(frame, keep=("label",), parts=4, entries=16, rounds=3)
    expected, books = _plain(rows, 4, 16, 3)
    assert found.codebooks == books
    assert sorted(((r.vec_id, r.label, bytes(r.code), r.error) for r in found.codes.collect()), key=str) == expected


def test_no_vectors_give_no_codes(spark):
    frame = spark.createDataFrame([(1, None), (2, [float("nan")])], "vec_id long, embedding array<float>")
    found = vector_codes.compress_vectors(frame)
    assert found.codes.collect() == [] and found.codebooks == [[]] * 4


def test_rows_next_to_each_other_on_the_curve_are_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8.0)] * 2), axis=-1).reshape(-1, 2)
    steps = np.abs(np.diff(grid[vector_codes.hilbert_order(grid)], axis=0)).sum(axis=1)
    assert steps.max() <= 2
