"""Removal of repeated passages against a plain search for equal strings, on small made-up texts."""

from __future__ import annotations

import random

import pytest

from tillstream.llm import repeated_passages

SIZE = 50


def _texts() -> list[str | None]:
    random.seed(8)
    text = lambda size, letters="abcdefgh ": "".join(random.choices(letters, k=size))
    shared, long = text(180), text(4000, "ab")
    near = shared[:90] + "#" + shared[91:]
    return [None, "", "short", shared, text(70) + shared + text(30), shared, near, text(20) + near, "é" * 120, "x" * 400, "x" * 49, "x" * 50, long, long[1000:3000] + "!", shared[:49], shared[:50], shared + shared, *[text(60) + shared[20:120] + text(60) for _ in range(25)]]


def _expected(rows: list[tuple[int, str | None]]) -> dict[int, tuple[bytes, list[tuple[int, int]]]]:
    seen, out = set(), {}
    for key, text in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - SIZE + 1):
            if data[i : i + SIZE] in seen:
                gone[i : i + SIZE] = b"1" * SIZE
            seen.add(data[i : i + SIZE])
        edges = [i for i in range(len(data) + 1) if (gone[i - 1] if i else 0) != (gone[i] if i < len(data) else 0)]
        out[key] = bytes(byte for byte, flag in zip(data, gone) if not flag), list(zip(edges[::2], edges[1::2]))
    return out


@pytest.mark.parametrize("hot, piece", [(1 << 13, 1 << 20), (2, 300)])
def test_removal_equals_the_plain_search(spark, monkeypatch, hot, piece):
    monkeypatch.setattr(repeated_passages, "HOT", hot)
    monkeypatch.setattr(repeated_passages, "PIECE_BYTES", piece)
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 5000)
    rows = list(enumerate(_texts()))
    random.shuffle(rows)
    documents = spark.createDataFrame([(i, text, "x", 1) for i, text in [*rows, rows[3]]], "doc_id long, text string, anchor string, place int").repartition(3)
    found = repeated_passages.remove_repeats(documents, size=SIZE).collect()
    assert len(found) == len(rows) + 1
    expected = _expected(rows)
    for row in found:
        assert (bytes(row.kept), [tuple(span) for span in row.spans]) == expected[row.doc_id], row.doc_id


def test_only_stretches_that_come_again_are_sorted():
    random.seed(9)
    shared = random.randbytes(70)
    segments = [random.randbytes(90), random.randbytes(15) + shared + random.randbytes(20), b"", shared + random.randbytes(5), random.randbytes(30)]
    numbers, offsets, kept = repeated_passages.trim_segments(segments, SIZE)
    assert (numbers.tolist(), offsets.tolist(), kept) == ([1, 3], [15, 0], [shared, shared])
    found, starts = repeated_passages.repeated_runs(segments, SIZE)
    assert (found.tolist(), starts.tolist()) == ([3] * 21, list(range(21)))


def test_no_documents_have_no_repeats(spark):
    assert repeated_passages.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
