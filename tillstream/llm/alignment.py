"""Aligns the tokens that two tokenizers make of the same text, and finds which tokens correspond across a corpus.

Tokens of both sides cover the same bytes. An as-of join finds, for each token's start, the other side's token that covers
it; both directions together give all pairs of tokens that overlap. Where both sides have a token start at the same byte, a
group of tokens ends, which can be translated as a whole.

Documents are aligned in blocks. A block sends each pair of ids that it links once, with the number of its documents that
hold the pair, so counting pairs over the corpus costs little even for pairs that every document has.
"""

from __future__ import annotations

import base64
import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.byte_pairs import pack_numbers, split_words, unpack_numbers
from tillstream.llm.tokenizers import SPLIT_PATTERN, token_ranks
from tillstream.session import materialize

#: Bytes of text in a block, and aligned at a time, at most, unless one text has more.
BLOCK_BYTES, SLICE_BYTES = 1 << 23, 1 << 20
#: No piece holds a space after another character, so texts may be encoded in such words.
_SPACED_WORDS = re.compile(r"[ ▁]*[^ ▁]+(?:[ ▁]+\Z)?|[ ▁]+")
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def byte_level_ranks(tokenizer: bytes) -> bytes:
    """The file of ranks that equals a byte-level BPE tokenizer in JSON, whose ids must follow the order of its merges."""
    model = json.loads(tokenizer)["model"]
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in set(shown)]
    as_byte = {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}
    merged = [model["vocab"]["".join(merge.split(" ") if isinstance(merge, str) else merge)] for merge in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("token ids do not follow the order of merges")
    lines = []
    for token, number in model["vocab"].items():
        if all(char in as_byte for char in token):
            lines.append(base64.b64encode(bytes(as_byte[char] for char in token)) + b" %d" % number)
    return b"\n".join(lines)


@dataclass(frozen=True)
class _Tokenizer:
    """The bytes of each token, and how texts with a space in front become tokens: by words, each of which is encoded on its own."""

    tokens: pa.Array
    split: Callable[[str], list[str]]
    encode: Callable[[list[str]], list[list[int]]]

    def ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token counts and the ids of all texts. Each distinct word is encoded once."""
        known: defaultdict[str, int] = defaultdict(count().__next__)
        places = [np.fromiter(map(known.__getitem__, words), np.int64, len(words)) for words in map(self.split, texts)]
        encoded = pa.array(self.encode(list(known)), pa.list_(pa.int64()))
        used = encoded.take(pa.array(np.concatenate([np.zeros(0, np.int64), *places])))
        ends = np.concatenate([[0], np.cumsum(used.value_lengths().to_numpy(), dtype=np.int64)])
        return np.diff(ends[np.cumsum([0, *map(len, places)])]), used.flatten().to_numpy()


@lru_cache(maxsize=2)
def _byte_level(ranks: bytes) -> _Tokenizer:
    known = token_ranks(ranks)
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=known, special_tokens={})
    by_id = {number: token for token, number in known.items()}
    tokens = pa.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.large_binary())
    return _Tokenizer(tokens, split_words, lambda words: [encoding.encode_ordinary(word) for word in words])


@lru_cache(maxsize=2)
def _sentence_pieces(model: bytes) -> _Tokenizer:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    shown = [bytes([int(piece[3:-1], 16)]) if processor.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)]
    may_cut = not any("▁" in piece.lstrip("▁") for piece in pieces)
    # The processor puts back the first space.
    encode = lambda words: processor.encode([word[1:] for word in words], num_threads=1)
    return _Tokenizer(pa.array(shown, pa.large_binary()), _SPACED_WORDS.findall if may_cut else lambda text: [text], encode)


@lru_cache(maxsize=2)
def _written(size: int) -> list[str]:
    """Each id after a comma, after a semicolon and after a bar."""
    return [f"{mark}{i}" for mark in ",;|" for i in range(size)]


def _same_bytes(texts: list[str], tokens: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each text whether its tokens join to it."""
    joined = tokens.take(pa.array(ids))
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(joined).to_numpy(), dtype=np.int64)])
    data = memoryview(joined.buffers()[2] or b"")
    bounds = ends[np.concatenate([[0], np.cumsum(sizes)])].tolist()
    return np.array([bytes(data[start:end]) == text.encode() for text, start, end in zip(texts, bounds, bounds[1:], strict=False)], dtype=bool)


def _side(tokens: pa.Array, sizes: np.ndarray, ids: np.ndarray, keep: np.ndarray) -> pd.DataFrame:
    """The tokens of the texts to keep: number of the text, start among the bytes of all of them, and id."""
    of = np.repeat(np.arange(len(sizes)), sizes)
    held = keep[of]
    ids, of = ids[held].astype(np.int64), of[held]
    ends = np.cumsum(pc.binary_length(tokens).to_numpy()[ids])
    return pd.DataFrame({"text": of, "start": np.concatenate([[0], ends[:-1]])[: len(ids)], "token": ids})


def _write_groups(a: pd.DataFrame, b: pd.DataFrame, group_a: np.ndarray, group_b: np.ndarray, size: int, vocabulary: int) -> list[str]:
    """Groups of each text as `a1,a2|b1;a3|b2,b3`."""
    first_a, first_b = (np.diff(group, prepend=-1) > 0 for group in (group_a, group_b))
    places_a = np.arange(len(a)) + np.searchsorted(group_b, group_a)
    places_b = np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")
    marked = np.empty(len(a) + len(b), dtype=np.int64)
    marked[places_a] = a["token"].to_numpy() + vocabulary * first_a
    marked[places_b] = b["token"].to_numpy() + 2 * vocabulary * first_b
    counts = sum(np.bincount(side["text"], minlength=size) for side in (a, b))
    written, bounds = _written(vocabulary), np.concatenate([[0], np.cumsum(counts)]).tolist()
    return ["".join(map(written.__getitem__, marked[start:end].tolist()))[1:] for start, end in zip(bounds, bounds[1:], strict=False)]


def _align_slice(first: pa.Array, second: pa.Array, tokens_a: tuple[np.ndarray, np.ndarray], tokens_b: tuple[np.ndarray, np.ndarray], keep: np.ndarray) -> tuple[dict[str, list], np.ndarray, np.ndarray]:
    """Counts and groups of each text, and all links: the number of their text and their pair of ids, a << 32 | b."""
    (sizes_a, _), (sizes_b, _) = tokens_a, tokens_b
    a, b = _side(first, *tokens_a, keep), _side(second, *tokens_b, keep)

    to_b = pd.merge_asof(a, b.assign(other=b["start"]), on="start", by="text", suffixes=("", "_other"))
    to_a = pd.merge_asof(b, a.assign(other=a["start"]), on="start", by="text", suffixes=("", "_other"))
    starts_a, starts_b = (to_b["other"] == to_b["start"]).to_numpy(), (to_a["other"] == to_a["start"]).to_numpy()
    inside = to_a[~starts_b]
    owners = np.concatenate([a["text"], inside["text"]]).astype(np.int64)
    pairs = np.concatenate([a["token"].to_numpy() << 32 | to_b["token_other"].to_numpy(np.int64), inside["token_other"].to_numpy(np.int64) << 32 | inside["token"].to_numpy()])

    size = len(keep)
    counted = (np.where(keep, sizes_a, 0), np.where(keep, sizes_b, 0), np.bincount(a["text"][starts_a], minlength=size), np.bincount(owners, minlength=size))
    vocabulary = max(len(first), len(second))
    groups = _write_groups(a, b, np.cumsum(starts_a), np.cumsum(starts_b), size, vocabulary)
    return {name: values.tolist() for name, values in zip(_COUNTS, counted, strict=True)} | {"groups": groups}, owners, pairs


def _slices(texts: pa.Array, most: int) -> Iterator[tuple[int, int]]:
    """Start and length of runs of texts with at most so many bytes, or of one text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        end = max(int(np.searchsorted(ends, (ends[start - 1] if start else 0) + most, side="right")), start + 1)
        yield start, end - start
        start = end


def _align_block(keys: pa.Array, texts: pa.Array, ranks: bytes, model: bytes) -> dict:
    rows: dict[str, list] = {name: [] for name in (*_COUNTS, "groups")}
    owners, pairs, repeats = [], [], []
    first, second = _byte_level(ranks), _sentence_pieces(model)
    spaced = [f" {text}" if text else "" for text in texts.to_pylist()]
    (sizes_a, ids_a), (sizes_b, ids_b) = first.ids(spaced), second.ids(spaced)
    keep = _same_bytes(spaced, first.tokens, ids_a, sizes_a) & _same_bytes(spaced, second.tokens, ids_b, sizes_b)
    ends_a, ends_b = (np.concatenate([[0], np.cumsum(sizes)]) for sizes in (sizes_a, sizes_b))
    for start, length in _slices(texts, SLICE_BYTES):
        end = start + length
        own_a, own_b = (sizes_a[start:end], ids_a[ends_a[start] : ends_a[end]]), (sizes_b[start:end], ids_b[ends_b[start] : ends_b[end]])
        found, of, linked = _align_slice(first.tokens, second.tokens, own_a, own_b, keep[start:end])
        for name, values in found.items():
            rows[name] += values
        order = np.lexsort((linked, of))
        of, linked = of[order], linked[order]
        firsts = np.flatnonzero((np.diff(of, prepend=-1) != 0) | (np.diff(linked, prepend=-1) != 0))
        owners.append(of[firsts] + start)
        pairs.append(linked[firsts])
        repeats.append(np.diff(firsts, append=len(of)))
    distinct, places, texts_with = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
    by_use = np.argsort(-texts_with, kind="stable")
    rank = np.empty_like(by_use)
    rank[by_use] = np.arange(len(by_use))
    sizes = np.bincount(np.concatenate(owners), minlength=len(texts))
    packed = {"sizes": pack_numbers(sizes), "places": pack_numbers(rank[places]), "repeats": pack_numbers(np.concatenate(repeats))}
    return {"documents": [dict(zip(("key", *rows), row, strict=True)) for row in zip(keys.to_pylist(), *rows.values(), strict=True)], "pairs": distinct[by_use], "held_by": texts_with[by_use], **packed}


def align_tokenizers(documents: DataFrame, ranks: bytes, model: bytes, key: str = "doc_id", text: str = "text", describe: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """Aligns byte-level BPE tokens (a) with SentencePiece tokens (b) of every whole text.

    One row for each input row: key, n_a, n_b, n_groups, n_links, n_best, count_sum, groups. The space that SentencePiece
    puts before a text is part of both sides. A link is a pair of overlapping tokens. Its count is the number of documents
    that link the same ids; count_sum adds it up over the links of a document, and n_best counts the links for which no
    other partner of their a has a higher count. `groups` is the alignment itself, as `a1,a2|b1;a3|b2,b3`; `describe` can turn
    it into something shorter before it is stored.

    Texts that are null or empty, or that a tokenizer changes, have zeros and no groups. Rows with equal keys are documents of their own.
    """
    source = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    key_type = source.schema["key"].dataType.simpleString()
    fields = ", ".join(f"{name}: long" for name in _COUNTS)
    schema = f"block long, documents array<struct<key: {key_type}, {fields}, groups: string>>, pairs array<long>, held_by array<long>, sizes binary, places binary, repeats binary"

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for start, length in _slices(batch["text"], BLOCK_BYTES):
                part = batch.slice(start, length)
                yield pa.RecordBatch.from_pylist([{"block": next(numbers), **_align_block(part["key"], part["text"], ranks, model)}], blocks_schema)

    document = pa.struct([("key", _arrow_type(source)), *[(name, pa.int64()) for name in _COUNTS], ("groups", pa.string())])
    blocks_schema = pa.schema([("block", pa.int64()), ("documents", pa.list_(document)), ("pairs", pa.list_(pa.int64())), ("held_by", pa.list_(pa.int64())), *[(name, pa.binary()) for name in ("sizes", "places", "repeats")]])
    described = F.transform("documents", lambda row: row.withField("groups", describe(row["groups"])))
    blocks = materialize(source.mapInArrow(align, schema).withColumn("documents", described))

    pairs = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "held_by")).alias("place", "pair")).select("block", "place", "pair.*")
    counts = pairs.groupBy(F.col("pairs").alias("pair")).agg(F.sum("held_by").alias("count"))
    highest = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("count").alias("highest"))
    ranked = counts.join(highest, F.shiftright("pair", 32) == F.col("a")).select("pair", "count", (F.col("count") == F.col("highest")).alias("is_best"))
    known = pairs.join(ranked, F.col("pairs") == F.col("pair")).select(F.col("block").alias("of_block"), "place", "count", "is_best")

    def add_up(block: pa.Table, counted: pa.Table) -> pa.Table:
        sizes, places, repeats = (unpack_numbers(block[name][0].as_py()).astype(np.int64) for name in ("sizes", "places", "repeats"))
        weights = np.zeros((counted.num_rows, 2), dtype=np.int64)
        weights[counted["place"].to_numpy()] = np.stack([counted["is_best"].to_numpy().astype(np.int64), counted["count"].to_numpy()], axis=1)
        sums = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(weights[places] * repeats[:, None], axis=0)])
        ends = np.concatenate([[0], np.cumsum(sizes)])
        n_best, count_sum = np.diff(sums[ends], axis=0).T
        rows = block["documents"].combine_chunks().flatten().flatten()
        return pa.table([*rows[:-1], pa.array(n_best), pa.array(count_sum), rows[-1]], names=["key", *_COUNTS, "n_best", "count_sum", "groups"])

    group_type = blocks.schema["documents"].dataType.elementType["groups"].dataType.simpleString()
    columns = ", ".join(f"{name} long" for name in (*_COUNTS, "n_best", "count_sum"))
    stored = blocks.select("block", "documents", "sizes", "places", "repeats")
    found = stored.groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(add_up, f"key {key_type}, {columns}, groups {group_type}")
    return found.withColumnRenamed("key", key)


def _arrow_type(source: DataFrame) -> pa.DataType:
    """The Arrow type of the column `key`."""
    return source.select("key").limit(0).toArrow().schema.field("key").type
