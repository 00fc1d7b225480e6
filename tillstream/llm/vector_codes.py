"""Compresses vectors to short codes: each part of a vector becomes the number of the nearest entry of a codebook.

Codebooks are learned in rounds, in whole numbers, so that every cluster gives the same result. Vectors are packed into
chunks once. In a chunk, each part is sorted along a Hilbert curve and cut into flat blocks of neighbours, which keep the
box around their vectors and the sum of them. A round first compares codebooks with boxes: only entries that may be
nearest to some point of a box stay on the block's list. If one is left, the whole block takes it, and its stored sum
counts; else the block's vectors are compared with the list. Tasks add up their sums, one row for each entry, so only
codebooks reach the driver.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.session import materialize

#: Vectors in a chunk, which a task holds in memory, and in a block of neighbours.
CHUNK, BLOCK = 1 << 15, 32
#: Squared distances between components of at most this size are exact as doubles.
EXACT = 1 << 22
_MOST = (1 << 63) - 1


@dataclass(frozen=True)
class CompressedVectors:
    """The codes of all vectors, and for each part its entries: lists of whole numbers."""

    codes: DataFrame
    codebooks: list[list[list[int]]]


def is_usable(vector: Column | str, scale: int = 1024) -> Column:
    """True for vectors that are not null and hold only components that are finite, also when scaled."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < F.lit(float("inf")))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def hilbert_order(values: np.ndarray) -> np.ndarray:
    """The order of rows along a Hilbert curve through the box around them."""
    values = values[:, :62]
    size = values.shape[1]
    bits = max(1, min(8, 62 // max(size, 1)))
    low, high = values.min(axis=0), values.max(axis=0)
    axes = ((values - low) / np.maximum(high - low, 1) * ((1 << bits) - 1)).astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i in range(size):
            is_set = (axes[:, i] >> bit) & 1 == 1
            swap = np.where(is_set, 0, (axes[:, 0] ^ axes[:, i]) & below)
            axes[:, 0] ^= np.where(is_set, below, swap)
            axes[:, i] ^= swap
    for i in range(1, size):
        axes[:, i] ^= axes[:, i - 1]
    turned = np.zeros(len(axes), dtype=np.int64)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where((axes[:, -1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    place = np.zeros(len(axes), dtype=np.int64)
    for bit in range(bits - 1, -1, -1):
        for i in range(size):
            place = place << 1 | ((axes[:, i] ^ turned) >> bit & 1)
    return np.argsort(place, kind="stable")


def _part_bounds(size: int, parts: int) -> list[tuple[int, int]]:
    ends = [size * i // parts for i in range(parts + 1)]
    return list(zip(ends, ends[1:], strict=False))


def _pack_chunk(values: np.ndarray, parts: int) -> bytes:
    """Blocks of neighbours for each part: their order, values, boxes and sums."""
    arrays = {}
    starts = np.arange(0, len(values), BLOCK)
    for part, (begin, end) in enumerate(_part_bounds(values.shape[1], parts)):
        own = values[:, begin:end]
        order = hilbert_order(own) if end > begin else np.arange(len(own))
        own = own[order]
        small = np.abs(own).max(initial=0) < 1 << 15
        arrays |= {f"order{part}": order.astype(np.int32), f"values{part}": own.astype(np.int16) if small else own}
        boxes = {"low": np.minimum, "high": np.maximum, "sum": np.add}
        arrays |= {f"{name}{part}": of.reduceat(own, starts, axis=0) for name, of in boxes.items()}
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def _shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each box, which entries may be nearest to a point in it. Rounding never takes one off the list."""
    nearest = np.zeros((len(low), len(entries)))
    farthest = np.zeros_like(nearest)
    with np.errstate(over="ignore"):
        for begin, end, entry in zip(low.T, high.T, entries.T, strict=True):
            under, over = begin[:, None] - entry, entry - end[:, None]
            nearest += np.maximum(np.maximum(under, over), 0) ** 2
            farthest += np.maximum(np.abs(under), np.abs(over)) ** 2
        return nearest * (1 - 1e-9) <= farthest.min(axis=1)[:, None] * (1 + 1e-9)


def _nearest(values: np.ndarray, entries: np.ndarray, exact: list[list[int]], listed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of the listed entries to each vector, the first of equals, and the squared distance."""
    chosen = entries[listed]
    if max(np.abs(values).max(initial=0), np.abs(chosen).max(initial=0)) <= EXACT and values.shape[1] <= 64:
        distances = (values**2).sum(axis=1)[:, None] - 2 * (values @ chosen.T) + (chosen**2).sum(axis=1)
        best = distances.argmin(axis=1)
        return listed[best], distances[np.arange(len(values)), best]
    whole = [[int(x) for x in row] for row in values]
    found = [min((sum((x - y) ** 2 for x, y in zip(row, exact[i], strict=True)), i) for i in listed.tolist()) for row in whole]
    return np.array([i for _, i in found]), np.array([distance for distance, _ in found], dtype=object)


def _blocks(chunk: dict, part: int, codebook: list[list[int]]) -> Iterator[tuple[int, slice, np.ndarray, np.ndarray | None]]:
    """For each block its number and rows, the nearest entries and squared distances; the latter are None if one entry suits all."""
    values = chunk[f"values{part}"]
    entries = np.array(codebook, dtype=float).reshape(len(codebook), -1)
    lists = _shortlists(chunk[f"low{part}"].astype(float), chunk[f"high{part}"].astype(float), entries)
    single = lists.sum(axis=1) == 1
    for number, listed in enumerate(lists):
        rows = slice(number * BLOCK, min((number + 1) * BLOCK, len(values)))
        if single[number]:
            yield number, rows, np.flatnonzero(listed), None
        else:
            yield number, rows, *_nearest(values[rows].astype(float), entries, codebook, np.flatnonzero(listed))


def _add_chunk(chunk: dict, codebooks: list[list[list[int]]], totals: dict[tuple[int, int], list[int]]) -> None:
    """Adds count and componentwise sum of the vectors nearest to each entry."""
    for part, codebook in enumerate(codebooks):
        values = chunk[f"values{part}"]
        small = values.dtype == np.int16
        sums = np.zeros((len(codebook), values.shape[1] + 1), dtype=np.int64 if small else object)
        for number, rows, chosen, distances in _blocks(chunk, part, codebook):
            if distances is None and small:
                sums[chosen[0], 1:] += chunk[f"sum{part}"][number].astype(np.int64)
                sums[chosen[0], 0] += rows.stop - rows.start
            else:
                own = values[rows] if small else np.array([[int(x) for x in row] for row in values[rows]], dtype=object).reshape(rows.stop - rows.start, -1)
                chosen = np.broadcast_to(chosen, len(own))
                np.add.at(sums[:, 1:], chosen, own)
                np.add.at(sums[:, 0], chosen, 1)
        for entry in np.flatnonzero(sums[:, 0]).tolist():
            old = totals.get((part, entry), [0] * sums.shape[1])
            totals[part, entry] = [x + int(y) for x, y in zip(old, sums[entry], strict=True)]


def _next_codebooks(chunks: DataFrame, codebooks: list[list[list[int]]]) -> list[list[list[int]]]:
    """Each entry replaced by the floored mean of the vectors nearest to it, if any."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[int, int], list[int]] = {}
        for batch in batches:
            for data in batch["blocks"]:
                _add_chunk(dict(np.load(io.BytesIO(data.as_py()))), codebooks, totals)
        rows = [{"part": part, "entry": entry, "total": [str(x) for x in total]} for (part, entry), total in totals.items()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema({"part": pa.int32(), "entry": pa.int32(), "total": pa.list_(pa.string())}))

    # Sums may exceed every number type of Spark, so they travel as text.
    def merge(table: pa.Table) -> pa.Table:
        total = [sum(map(int, column)) for column in zip(*table["total"].to_pylist(), strict=True)]
        return table.slice(0, 1).set_column(2, "total", pa.array([[str(x) for x in total]]))

    schema = "part int, entry int, total array<string>"
    sums = chunks.select("blocks").mapInArrow(add, schema).groupBy("part", "entry").applyInArrow(merge, schema)
    renewed = [[list(entry) for entry in codebook] for codebook in codebooks]
    for row in sums.collect():
        count, *total = map(int, row["total"])
        renewed[row["part"]][row["entry"]] = [x // count for x in total]
    return renewed


def compress_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", keep: tuple[str, ...] = (), parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024
) -> CompressedVectors:
    """Codes (key, the columns in `keep`, code, error) of all usable vectors and the codebooks they refer to.

    Components become floor(scale * x). A vector is cut into equal consecutive parts. A part's codebook starts as that
    part of the vectors with the smallest keys; in each round every entry becomes the floored mean of the parts nearest to
    it. `code` has a byte for each part; `error` is the squared distance, at most the largest long.

    Vectors that are null or hold null or non-finite components are left out, and so are those of another length than the
    one with the smallest key. Repeated rows and keys each have a row; null keys come last.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte for each part, so a codebook has 1 to 256 entries")
    names = list(dict.fromkeys([key, *keep]))
    usable = vectors.where(is_usable(vector, scale)).select(F.struct(*names).alias("row"), F.col(vector).cast("array<double>").alias("vector"))
    first = [row["vector"] for row in usable.orderBy(F.col(f"row.`{key}`").asc_nulls_last(), "vector").select("vector").limit(entries).collect()]
    size = len(first[0]) if first else 0
    whole = [[int(x) for x in np.floor(np.array(row) * scale)] for row in first if len(row) == size]
    codebooks = [[row[begin:end] for row in whole] for begin, end in _part_bounds(size, parts)]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def chunk() -> pa.RecordBatch:
            table = pa.Table.from_batches(waiting).combine_chunks()
            values = np.floor(table["vector"].chunk(0).flatten().to_numpy().reshape(-1, size) * scale)
            rows = table["row"].chunk(0)
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(rows)], rows), pa.array([_pack_chunk(values, parts)])], ["rows", "blocks"])

        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= CHUNK:
                yield chunk()
        if sum(map(len, waiting)):
            yield chunk()

    row_type = usable.schema["row"].dataType.simpleString()
    chunks = materialize(usable.where(F.size("vector") == size).mapInArrow(pack, f"rows array<{row_type}>, blocks binary"))
    for _ in range(rounds if size else 0):
        codebooks = _next_codebooks(chunks, codebooks)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data in zip(batch["rows"], batch["blocks"], strict=True):
                chunk = dict(np.load(io.BytesIO(data.as_py())))
                codes = np.zeros((len(rows), parts), dtype=np.uint8)
                errors = np.zeros(len(rows), dtype=object)
                for part, codebook in enumerate(codebooks):
                    order = chunk[f"order{part}"]
                    for _, own, chosen, distances in _blocks(chunk, part, codebook):
                        if distances is None:
                            entry = np.array(codebook, dtype=float).reshape(len(codebook), -1)
                            distances = _nearest(chunk[f"values{part}"][own].astype(float), entry, codebook, chosen)[1]
                        codes[order[own], part] = chosen
                        errors[order[own]] += np.array([int(x) for x in distances], dtype=object)
                least = pa.array([min(x, _MOST) for x in errors], pa.int64())
                yield pa.RecordBatch.from_arrays([rows.values, pa.array([code.tobytes() for code in codes], pa.binary()), least], ["row", "code", "error"])

    coded = chunks.mapInArrow(assign, f"row {row_type}, code binary, error long")
    return CompressedVectors(coded.select("row.*", "code", "error"), codebooks)
