"""Byte-level BPE encoding and decoding of whole corpora.

Merging bytes is the slow part of encoding, and natural text repeats its words. So texts are split into words with
their positions, each distinct word of the corpus is encoded once, and the ids return to the positions of the word:

1. Each batch of texts becomes a block: the distinct words of the block, and for each text the places of its words in
   that list.
2. The word lists travel by the hash of the word. A task encodes each distinct word that meets in it once, for all
   blocks. However common a word is, a block sends it once.
3. Word ids return to their block, where texts are put together by position.

Everything is one lazy plan of two shuffles. Texts themselves are never shuffled, only packed positions.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.tokenizers import SPLIT_PATTERN, token_ranks

#: Bytes of text in a block, at most, unless one text has more.
BLOCK_BYTES = 1 << 24
_CODEC = pa.Codec("zstd", 6)
_LATIN = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
#: The split pattern for texts in Latin letters and ASCII digits, for the faster engine.
_LATIN_SPLIT = re.compile(rf" ?[{_LATIN}]+|'(?:[stmd]|re|ve|ll)| ?[0-9]+| ?[^\s0-9{_LATIN}]+|\s+(?!\S)|\s+")
_NOT_LATIN = re.compile("[\x1c-\x1f²³¹¼-¾ɐ-\U0010ffff]")
_ANY_SPLIT = regex.compile(SPLIT_PATTERN)
_PACKED = "block long, part int, keys array<{key}>, sizes binary, places binary, data binary"


def split_words(text: str) -> list[str]:
    """The matches of the split pattern, in order; together they are the text."""
    return (_ANY_SPLIT if _NOT_LATIN.search(text) else _LATIN_SPLIT).findall(text)


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=token_ranks(ranks), special_tokens={})


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Compresses numbers below 2**32 byte by byte, as most are small."""
    planes = np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return len(numbers).to_bytes(8, "little") + _CODEC.compress(planes, asbytes=True)


def unpack_numbers(packed: bytes) -> np.ndarray:
    """The numbers that `pack_numbers` was given."""
    size = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(_CODEC.decompress(packed[8:], size * 4), dtype=np.uint8).reshape(4, size)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _split_block(block: int, keys: pa.Array, texts: pa.Array, parts: int) -> Iterator[dict]:
    """The rows of a block: its distinct words by part, then its keys with the number and the positions of their words."""
    known: defaultdict[str, int] = defaultdict(count().__next__)
    places, sizes = [np.zeros(0, np.uint32)], []
    for text in texts:
        words = split_words(text.as_py() or "")
        places.append(np.fromiter(map(known.__getitem__, words), np.uint32, len(words)))
        sizes.append(len(words))
    places = np.concatenate(places)
    # Places are by frequency, as small numbers take less room.
    by_use = np.argsort(-np.bincount(places, minlength=len(known)), kind="stable")
    place = np.empty(len(known), np.uint32)
    place[by_use] = np.arange(len(known))
    held = [word.encode() for word in known]
    held = [held[i] for i in by_use]
    part = np.fromiter((crc32(word) % parts for word in held), np.int64, len(held))
    order = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange(parts + 1))
    for number in np.flatnonzero(np.diff(bounds)).tolist():
        own = order[bounds[number] : bounds[number + 1]]
        words = [held[i] for i in own]
        yield {"block": block, "part": number, "sizes": pack_numbers(np.array([len(word) for word in words])), "places": pack_numbers(own), "data": _CODEC.compress(b"".join(words), asbytes=True)}
    yield {"block": block, "part": parts + block % parts, "keys": keys, "sizes": pack_numbers(np.array(sizes)), "data": pack_numbers(place[places])}


def _encode_words(ranks: bytes, rows: list[dict]) -> None:
    """Replaces the words of one part by their ids, encoding each distinct word once."""
    encoding = _encoding(ranks)
    known: defaultdict[bytes, int] = defaultdict(count().__next__)
    found = []
    for row in rows:
        ends = np.cumsum(unpack_numbers(row["sizes"]), dtype=np.int64).tolist()
        data = _CODEC.decompress(row["data"], ends[-1], asbytes=True)
        words = [data[start:end] for start, end in zip([0, *ends], ends, strict=False)]
        found.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
    ids = pa.array([encoding.encode_ordinary(word.decode()) for word in known], pa.list_(pa.uint32()))
    sizes = ids.value_lengths().to_numpy()
    for row, places in zip(rows, found, strict=True):
        row["sizes"], row["data"] = pack_numbers(sizes[places]), pack_numbers(ids.take(pa.array(places)).flatten().to_numpy())


def _join_block(rows: list[dict]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Keys, token counts and the ids of all texts of a block, from its encoded words and its positions."""
    texts = next(row for row in rows if row.get("keys") is not None)
    words = [row for row in rows if row.get("keys") is None]
    empty = [np.zeros(0, np.uint32)]
    slots, sizes, ids = (np.concatenate(empty + [unpack_numbers(row[name]) for row in words]) for name in ("places", "sizes", "data"))
    where = np.empty(len(slots), np.int64)
    where[slots] = np.arange(len(slots))
    places = where[unpack_numbers(texts["data"])]
    by_word = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), pa.array(ids))
    ends = np.concatenate([[0], np.cumsum(sizes[places], dtype=np.int64)])
    bounds = np.concatenate([[0], np.cumsum(unpack_numbers(texts["sizes"]), dtype=np.int64)])
    return texts["keys"], np.diff(ends[bounds]), by_word.take(pa.array(places)).flatten().to_numpy()


def encode_batch(texts: pa.Array, ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Token counts and the ids of all texts of one batch, each distinct word of the batch being encoded once."""
    rows = list(_split_block(0, texts, texts, 1))
    _encode_words(ranks, rows[:-1])
    _, sizes, ids = _join_block(rows)
    return sizes, ids


def encode_texts(documents: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, n_tokens and ids (little-endian unsigned 32-bit integers) of every text, without special tokens.

    One row for each input row, whatever its key; other columns are left out. Null texts count as empty and have no ids.
    """
    spark = documents.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    source = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = source.schema["key"].dataType.simpleString()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in _slices(batch):
                yield _as_batch(list(_split_block(block, part["key"], part["text"], parts)), batch.schema.field("key").type)
                block += 1

    def encode(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        if rows[0]["part"] >= parts:
            return table
        _encode_words(ranks, rows)
        return pa.Table.from_batches([_as_batch(rows, table.schema.field("keys").type.value_type)])

    def join(table: pa.Table) -> pa.Table:
        keys, sizes, ids = _join_block(table.to_pylist())
        ends = np.concatenate([[0], np.cumsum(sizes * 4)]).astype(np.int32)
        pa.default_memory_pool().release_unused()
        packed = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])
        return pa.table({"key": pa.array(keys, table.schema.field("keys").type.value_type), "n_tokens": pa.array(sizes, pa.int64()), "ids": packed})

    packed = _PACKED.format(key=kind)
    blocks = source.mapInArrow(split, packed).groupBy("part").applyInArrow(encode, packed)
    return blocks.groupBy("block").applyInArrow(join, f"key {kind}, n_tokens long, ids binary").withColumnRenamed("key", key)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows with at most BLOCK_BYTES of text each, or with one text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(ends):
        taken = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, taken + BLOCK_BYTES, side="right")))
        yield batch.slice(start, end - start)
        start = end


def _as_batch(rows: list[dict], key: pa.DataType) -> pa.RecordBatch:
    columns = {"block": pa.int64(), "part": pa.int32(), "keys": pa.list_(key), "sizes": pa.binary(), "places": pa.binary(), "data": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array([row.get(name) for row in rows], kind) for name, kind in columns.items()], list(columns))


def decode_tokens(ids: Column | str, ranks: bytes) -> Column:
    """The bytes that packed ids (as `encode_texts` returns them) stand for; null for null.

    A join with the table of token bytes, on the id as its row number. The table has one row for each token of the
    vocabulary, so every task holds it whole.
    """

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = _token_bytes(ranks)
        for packed in batches:
            bounds = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset :][: len(packed) + 1]
            numbers = np.frombuffer(packed.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]].view("<u4")
            joined = table.take(pa.array(numbers))
            ends = np.frombuffer(joined.buffers()[1], np.int32)[(bounds - bounds[0]) // 4] if len(joined) else np.zeros(len(packed) + 1, np.int32)
            out = pa.Array.from_buffers(pa.binary(), len(packed), [None, pa.py_buffer(np.ascontiguousarray(ends)), joined.buffers()[2]])
            yield pc.if_else(packed.is_valid(), out, None)

    return decode(ids)


@lru_cache(maxsize=2)
def _token_bytes(ranks: bytes) -> pa.Array:
    by_id = {number: token for token, number in token_ranks(ranks).items()}
    return pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.binary())
