"""Removes passages that occur earlier in the corpus, byte for byte, whatever documents they are in.

Every run of `size` bytes has an anchor: the short string in it with the smallest hash. Neighbouring runs with one anchor
make a segment. Equal runs have equal anchors, so segments meet by their anchors, and anchors that occur once in the
corpus need no further look. Of equal segments only the first goes on, as all runs of the others start earlier. Where
different segments share an anchor, they go to a shard, which sorts all their suffixes; runs that are equal then lie side
by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.suffix_sorting import scratch_array, sorted_suffixes
from tillstream.llm.word_hashing import mix
from tillstream.session import materialize

#: Bytes of an anchor.
ANCHOR = 32
#: Bytes of text cut into segments at a time, and bytes of segments in a shard, about. With this many shards, they grow instead.
PIECE_BYTES, SHARD_BYTES, SHARDS = 1 << 18, 1 << 21, 20_000
#: If more different segments share an anchor, their runs are dealt to shards one by one.
HOT = 1 << 13
_BASE = 0x9E3779B97F4A7C15
#: A place holds a checksum of the text, the start of a segment and its number of runs; this many bits are for the latter two.
_START_BITS, _RUN_BITS = 33, 7


@lru_cache(maxsize=4)
def _powers(size: int, base: int) -> np.ndarray:
    powers = np.full(size, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` values that follow each other."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def find_segments(data: np.ndarray, is_start: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Start, number of runs, hash of the anchor and hash of all bytes of each segment; runs begin where `is_start` holds."""
    if len(data) < size:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    length = max(PIECE_BYTES * 2, len(data) + 1)
    forth, back = _powers(length, _BASE), _powers(length, pow(_BASE, -1, 1 << 64))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * forth[: len(data)], out=sums[1:])
    hashes = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * back[: len(data) - ANCHOR + 1])
    bits = np.uint64(int(len(data)).bit_length())
    least = _sliding_least((hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64), size - ANCHOR + 1)
    anchors = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    starts = np.flatnonzero(is_start[: len(anchors)])
    new = (np.diff(anchors[starts], prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1)
    firsts = np.flatnonzero(new)
    runs = np.diff(firsts, append=len(starts))
    starts = starts[firsts]
    anchors, ends = anchors[starts], starts + runs + size - 1
    whole = mix((sums[ends] - sums[starts]) * back[starts] + runs.astype(np.uint64) * np.uint64(_BASE))
    return starts, runs, hashes[anchors].view(np.int64), mix(whole + (anchors - starts).astype(np.uint64)).view(np.int64)


def _pieces(texts: list[bytes], size: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """(text, offset, bytes) in groups of about PIECE_BYTES. Pieces of one text overlap, so that each run is whole in one."""
    group, waiting = [], 0
    for number, text in enumerate(texts):
        for offset in range(0, max(len(text) - size + 1, 0), PIECE_BYTES):
            piece = text[offset : offset + PIECE_BYTES + size - 1]
            group.append((number, offset, piece))
            waiting += len(piece)
            if waiting >= PIECE_BYTES:
                yield group
                group, waiting = [], 0
    if group:
        yield group


def _without_repeats(rows: pa.RecordBatch, keys: pa.Array, *numbers: pa.Array) -> pa.RecordBatch:
    """Leaves out rows that equal the one before them in their key and these numbers."""
    columns = [keys.dictionary_encode("encode").indices, *numbers]
    return rows.filter(pa.array(np.any([np.diff(column.to_numpy(), prepend=-1) != 0 for column in columns], axis=0)))


def _segments(documents: DataFrame, size: int) -> DataFrame:
    """(anchor, digest, key, place) of every segment of the corpus.

    Segments that equal an earlier one of their batch have no digest, and their anchor is a random number.
    """
    tie_shift = _START_BITS + _RUN_BITS

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch, [("key", "ascending"), ("tie", "ascending")], null_placement="at_start"))
            batch = _without_repeats(batch, batch["key"], batch["tie"])
            ties = batch["tie"].to_numpy() << tie_shift
            found = []
            for group in _pieces(batch["data"].to_pylist(), size):
                lengths = np.array([len(piece) for *_, piece in group])
                ends = np.cumsum(lengths)
                valid = np.ones(int(ends[-1]), dtype=bool)
                for end in ends.tolist():
                    valid[max(end - size + 1, 0) : end] = False
                starts, runs, anchors, digests = find_segments(np.frombuffer(b"".join(piece for *_, piece in group), np.uint8), valid, size)
                piece = np.searchsorted(ends, starts, side="right")
                text, offset = (np.array(column)[piece] for column in list(zip(*group, strict=True))[:2])
                places = ties[text] | (starts - (ends - lengths)[piece] + offset) << _RUN_BITS | runs
                found.append((anchors, digests, text, places))
            if found:
                anchors, digests, text, places = map(np.concatenate, zip(*found, strict=True))
                order = np.lexsort((digests, anchors))
                again = order[1:][(np.diff(anchors[order]) == 0) & (np.diff(digests[order]) == 0)]
                is_copy = np.zeros(len(anchors), dtype=bool)
                is_copy[again] = True
                anchors[again] = mix(places[again].astype(np.uint64)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(digests, mask=is_copy), batch["key"].take(pa.array(text)), pa.array(places)], ["anchor", "digest", "key", "place"])

    return documents.mapInArrow(cut, f"anchor long, digest long, key {documents.schema['key'].dataType.simpleString()}, place long")


def _later(runs: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """All but the first in the corpus of each group of equal runs; groups begin at these places."""
    least = np.minimum.reduceat(runs, begins) if len(begins) else begins
    return runs[runs != np.repeat(least, np.diff(begins, append=len(runs)))]


def trim_segments(segments: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Number, offset and bytes of what is left of segments without the runs at their edges that no other run equals.

    Runs with different hashes differ. Segments without a hash that comes again are left out, so they need no sorting.
    """
    lengths = np.array([len(segment) for segment in segments], dtype=np.int64)
    ends = np.cumsum(lengths)
    if not len(lengths) or ends[-1] < size:
        return ends[:0], ends[:0], []
    data = np.frombuffer(b"".join(segments), np.uint8)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data + np.uint64(1)) * _powers(len(data), _BASE), out=sums[1:])
    hashes = mix((sums[size:] - sums[:-size]) * _powers(len(data), pow(_BASE, -1, 1 << 64))[: len(data) - size + 1])
    # The last bits make room for places, so that one sort brings equal hashes together with where they are.
    bits = np.uint64(len(data).bit_length())
    found = np.sort((hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64))
    again = np.diff(found >> bits) == 0
    places = np.sort((found[np.append(again, False) | np.append(False, again)] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64))
    of = np.searchsorted(ends, places, side="right")
    whole = places + size <= ends[of]
    places, of = places[whole], of[whole]
    new = np.flatnonzero(np.diff(of, prepend=-1))
    firsts, lasts = places[new], places[np.append(new[1:], len(of)) - 1] if len(of) else places
    kept = [data[first : last + size].tobytes() for first, last in zip(firsts.tolist(), lasts.tolist(), strict=True)]
    return of[new], firsts - (ends - lengths)[of[new]], kept


def repeated_runs(segments: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Segment and offset, in order, of each run of `size` bytes that also starts earlier in these segments."""
    numbers, offsets, segments = trim_segments(segments, size)
    if not segments:
        return numbers, offsets
    lengths = np.array([len(segment) for segment in segments], dtype=np.int64)
    ends = np.cumsum(lengths + 1)
    data = scratch_array(int(ends[-1]) + 8, np.uint8)
    text = scratch_array(int(ends[-1]) + 1, np.int16)
    for end, segment in zip((ends - 1).tolist(), segments, strict=True):
        data[end - len(segment) : end] = np.frombuffer(segment, np.uint8)
    text[:-1] = data[: ends[-1]]
    text[:-1] += 2
    text[ends - 1] = 1
    room = scratch_array(len(text), np.bool_)
    for start, end in zip((ends - 1 - lengths).tolist(), (ends - size).tolist(), strict=True):
        room[start : max(start, end)] = True
    words = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))

    found: list[np.ndarray] = [np.zeros(0, np.int64)]
    held = np.zeros(0, np.int64)
    for run in sorted_suffixes(text, 257):
        run = np.concatenate([held, run[room[run]]])
        equal = np.arange(max(len(run) - 1, 0))
        for step in (*range(0, size - 7, 8), size - 8):
            equal = equal[words[run[equal] + step] == words[run[equal + 1] + step]]
        begins = np.delete(np.arange(len(run)), equal + 1)
        # The last group may go on.
        last = int(begins[-1]) if len(begins) else 0
        found.append(_later(run[:last], begins[:-1]))
        held = run[last:]
    found.append(_later(held, np.arange(min(len(held), 1))))
    repeated = np.sort(np.concatenate(found))
    of = np.searchsorted(ends, repeated, side="right")
    return numbers[of], repeated - (ends - 1 - lengths)[of] + offsets[of]


def _spans(starts: np.ndarray, counts: np.ndarray, size: int) -> list[tuple[int, int]]:
    """The stretches of bytes that these runs cover together."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate((starts + counts)[order] + size - 1)
    new = np.flatnonzero(np.append(True, starts[1:] > ends[:-1])) if len(starts) else np.zeros(0, np.int64)
    return list(zip(starts[new].tolist(), ends[np.append(new[1:], len(ends)) - 1].tolist(), strict=True)) if len(starts) else []


def _cut_segments(wanted: DataFrame, shape: str, size: int) -> DataFrame:
    """The bytes of each segment in `wanted`, with a number by which to deal them to shards."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, rows in zip(batch["data"], batch["rows"], strict=True):
                data, rows, deal, offsets, pieces, taken = data.as_py(), rows.values, [], [], [], []
                columns = (rows.field(name).to_numpy(zero_copy_only=False).tolist() for name in ("anchor", "place", "is_hot"))
                for number, (anchor, place, is_hot) in enumerate(zip(*columns, strict=True)):
                    start, runs = place >> _RUN_BITS & (1 << _START_BITS) - 1, place & (1 << _RUN_BITS) - 1
                    step = 1 if is_hot else runs
                    for offset in range(0, runs, step):
                        piece = data[start + offset : start + offset + step + size - 1]
                        pieces.append(piece)
                        deal.append(crc32(piece) if is_hot else anchor)
                        offsets.append(offset)
                        taken.append(number)
                yield pa.RecordBatch.from_arrays([pa.array(deal, pa.int64()), pa.array(offsets, pa.int32()), pa.array(pieces, pa.binary()), rows.take(pa.array(taken, pa.int64()))], ["deal", "offset", "data", "segment"])

    return wanted.select("data", "rows").mapInArrow(cut, f"deal long, offset int, data binary, segment {shape}")


def _judge(dealt: DataFrame, shape: str, size: int) -> DataFrame:
    """The segments that hold runs which start earlier, and where: pairs of start and number of runs."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        # Equal rows bring the same segments again.
        table = _without_repeats(table, table["segment"].field("key"), table["segment"].field("place"), table["offset"])
        segments, offsets = table["segment"], table["offset"].to_numpy()
        of, starts = repeated_runs(table["data"].to_pylist(), size)
        starts = starts + offsets[of]
        new = np.flatnonzero((np.diff(of, prepend=-1) != 0) | (np.diff(starts, prepend=-2) != 1))
        counts = np.diff(new, append=len(of))
        yield pa.RecordBatch.from_arrays([segments.take(pa.array(of[new])), pa.array(starts[new]), pa.array(counts)], ["segment", "start", "count"])

    return dealt.mapInArrow(judge, f"segment {shape}, start long, count long")


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", size: int = 100) -> DataFrame:
    """Every text without the bytes that belong to a run of `size` bytes which also starts earlier in the corpus.

    One row for each input row: key, kept (the remaining bytes, in UTF-8 where no cut splits a character), spans (start and
    end of each stretch removed). Earlier is a smaller key, or the same key and an earlier start. Runs are judged on the
    input, may overlap, and never cross texts. Null texts count as empty. Equal rows count as one document, so they do not
    repeat each other; different texts of one key come in a fixed order. Null keys come first.
    """
    if not ANCHOR + 8 <= size < ANCHOR + (1 << _RUN_BITS) - 1:
        raise ValueError(f"size must be from {ANCHOR + 8} to {ANCHOR + (1 << _RUN_BITS) - 2}")
    data = F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary")
    tie = F.crc32(data) % (1 << 63 - _START_BITS - _RUN_BITS)
    # The filter keeps all rows; without it, texts would be shuffled again for the second join.
    source = documents.select(F.col(key).alias("key"), tie.alias("tie"), data.alias("data")).where("tie is not null")
    meeting = Window.partitionBy("anchor")
    own = F.struct("key", "place")
    first = F.first(own).over(Window.partitionBy("anchor", "digest").orderBy("key", "place"))
    is_copy = F.col("digest").isNull() | ~first.eqNullSafe(own)
    ranked = _segments(source, size).repartition("anchor").withColumn("is_copy", is_copy)
    different = F.count_if(~F.col("is_copy")).over(meeting)
    found = materialize(ranked.withColumn("different", different).where("is_copy or different > 1").select("anchor", "key", "place", "is_copy", (F.col("different") > HOT).alias("is_hot")))

    tie_of = F.shiftright("place", _START_BITS + _RUN_BITS)
    same_text = F.col("key").eqNullSafe(F.col("of")) & (F.col("tie") == F.col("of_tie"))
    row = F.struct("anchor", "key", "place", "is_hot")
    firsts = found.where("not is_copy")
    wanted = firsts.groupBy(F.col("key").alias("of"), tie_of.alias("of_tie")).agg(F.collect_list(row).alias("rows"))
    shape = wanted.schema["rows"].dataType.elementType.simpleString()
    shards = min(-(-firsts.count() * 3 * size // 2 // SHARD_BYTES) or 1, SHARDS)
    cut = _cut_segments(source.join(wanted, same_text), shape, size)
    dealt = cut.repartition(shards, "deal").sortWithinPartitions("segment.key", "segment.place", "offset")
    judged = _judge(dealt, shape, size).select("segment.key", "segment.place", "start", "count")

    copies = found.where("is_copy").select("key", "place", F.lit(0).cast("long").alias("start"), F.col("place").bitwiseAND((1 << _RUN_BITS) - 1).alias("count"))
    start = F.shiftright("place", _RUN_BITS).bitwiseAND((1 << _START_BITS) - 1) + F.col("start")
    runs = judged.unionByName(copies).select(F.col("key").alias("of"), tie_of.alias("of_tie"), F.struct(start.alias("start"), "count").alias("run"))
    removed = runs.groupBy("of", "of_tie").agg(F.collect_list("run").alias("runs"))

    @F.arrow_udf("struct<kept: binary, spans: array<struct<start: long, end: long>>>")
    def cut_out(texts: pa.Array, runs: pa.Array) -> pa.Array:
        kept, spans = [], []
        for text, own in zip(texts, runs, strict=True):
            data, own = text.as_py(), own.values if own.is_valid else None
            spans.append(_spans(own.field("start").to_numpy(), own.field("count").to_numpy(), size) if own else [])
            bounds = [0, *(end for span in spans[-1] for end in span), len(data)]
            kept.append(b"".join(data[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)))
        pairs = pa.array([[{"start": start, "end": end} for start, end in span] for span in spans], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pairs], ["kept", "spans"])

    return source.join(removed, same_text, "left").select(F.col("key").alias(key), cut_out("data", "runs").alias("out")).select(key, "out.*")
