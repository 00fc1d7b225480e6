"""Token ids on disk in the order in which training reads them.

Texts are encoded and joined into sequences of equal length. A keyed permutation gives each sequence its slot in a
global shuffled order without sorting by random numbers: a Feistel network permutes the numbers below a power of
four, and numbers that land beyond the last sequence go through it again until they land inside. Shard files hold
consecutive slots as records of one size. So a reader finds any slot by arithmetic, reads on sequentially, and resumes
after a stop from the slot number alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.byte_pairs import encode_batch, pack_numbers, unpack_numbers
from tillstream.llm.word_hashing import mix
from tillstream.session import materialize

_ROUNDS = 6
#: Each record ends with this byte, which lets Spark's line writer write the files.
_RECORD_END = 1


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A permutation of the numbers 0 to size - 1, chosen by the key."""
    half = np.uint64(max(1, (int(size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, _ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key))

    def feistel(values: np.ndarray) -> np.ndarray:
        left, right = values >> half, values & mask
        for each in keys:
            left, right = right, left ^ (mix(right + each) & mask)
        return (left << half) | right

    out = feistel(numbers.astype(np.uint64))
    while len(beyond := np.flatnonzero(out >= np.uint64(size))):
        out[beyond] = feistel(out[beyond])
    return out.astype(np.int64)


def slot_of(number: Column, size: int, key: int) -> Column:
    """The slot of each sequence number under `permute`."""

    @F.arrow_udf("long")
    def slots(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for numbers in batches:
            yield pa.array(permute(numbers.to_numpy(), size, key))

    return slots(number)


def ids_by_use(documents: DataFrame, ranks: bytes, end_id: int, text: str = "text", sample: int = 2000) -> np.ndarray:
    """All ids up to `end_id`, the most common ones of a sample of texts first.

    Sequences are stored as places in this list, which takes a quarter less room than ids do. The sample (this many texts, up
    to 10,000 characters of each) decides only how much.
    """
    texts = documents.select(F.substring(F.col(text).cast("string"), 1, 10_000).alias("text")).limit(sample)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, times = np.unique(encode_batch(batch["text"], ranks)[1], return_counts=True)
            yield pa.RecordBatch.from_pydict({"id": found.astype(np.int64), "times": times.astype(np.int64)})

    counted = texts.mapInArrow(count, "id long, times long").groupBy("id").agg(F.sum("times").alias("times")).toArrow()
    times = np.zeros(end_id + 1, np.int64)
    times[counted["id"].to_numpy()] = counted["times"].to_numpy()
    return np.argsort(-times, kind="stable").astype(np.uint32)


def token_sequences(documents: DataFrame, ranks: bytes, length: int, end_id: int, by_use: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The texts' ids, each text followed by `end_id`, cut into sequences of `length` tokens.

    Columns: origin and number (partition and place in it), n_tokens, keys (of the texts in it, in order) and ids
    (compressed, as places in `by_use`). Only the last sequence of a partition can be shorter. A null text counts as empty.
    """
    source = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    place = np.argsort(by_use).astype(np.uint32)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        origin, number = TaskContext.get().partitionId(), 0
        rest, rest_keys, rest_bounds, types = np.zeros(0, np.uint32), [], np.zeros(0, np.int64), None
        for batch in batches:
            types = pa.schema({"origin": pa.int64(), "number": pa.int64(), "n_tokens": pa.int32(), "keys": pa.list_(batch.schema.field("key").type), "ids": pa.binary()})
            sizes, ids = encode_batch(batch["text"], ranks)
            ends = np.cumsum(sizes)
            stream = np.concatenate([rest, place[np.insert(ids, ends, end_id)]])
            keys = [*rest_keys, *batch["key"].to_pylist()]
            bounds = np.concatenate([rest_bounds, len(rest) + ends + np.arange(1, len(ends) + 1)])
            full = len(stream) // length
            yield pa.RecordBatch.from_pylist([_sequence(origin, number + i, stream, keys, bounds, i * length, length) for i in range(full)], schema=types)
            number += full
            last = int(np.searchsorted(bounds, full * length, side="right"))
            rest, rest_keys, rest_bounds = stream[full * length :], keys[last:], bounds[last:] - full * length
        if len(rest):
            yield pa.RecordBatch.from_pylist([_sequence(origin, number, rest, rest_keys, rest_bounds, 0, length)], schema=types)

    return source.mapInArrow(cut, f"origin long, number long, n_tokens int, keys array<{kind}>, ids binary")


def _sequence(origin: int, number: int, stream: np.ndarray, keys: list, bounds: np.ndarray, start: int, length: int) -> dict:
    """One sequence; `bounds` says where each text ends in the stream."""
    ids = stream[start : start + length]
    first, last = np.searchsorted(bounds, start, side="right"), np.searchsorted(bounds, start + len(ids), side="left")
    return {"origin": origin, "number": number, "n_tokens": len(ids), "keys": keys[first : last + 1], "ids": pack_numbers(ids)}


def write_shards(sequences: DataFrame, folder: str, length: int, end_id: int, by_use: np.ndarray, key: int, per_shard: int = 1 << 14) -> DataFrame:
    """Writes all sequences in the order that `key` chooses; returns slot, shard, n_tokens and keys of each.

    `folder` must not exist yet. Its n-th file by name is shard n and holds slots n * per_shard and on, as `length`
    little-endian ids of `id_bytes(end_id)` bytes and one more byte each. Short sequences are filled up with `end_id`,
    which must be the largest id. `by_use` is the list with which the sequences were made. Without sequences, nothing is written.
    """
    sequences = materialize(sequences)
    counts = {row["origin"]: row["count"] for row in sequences.groupBy("origin").count().collect()}
    size = sum(counts.values())
    if not size:
        return sequences.select(F.col("number").alias("slot"), F.lit(0).alias("shard"), "n_tokens", "keys")
    starts = np.cumsum([0, *(counts[origin] for origin in sorted(counts))]).tolist()
    offsets = sequences.sparkSession.createDataFrame(list(zip(sorted(counts), starts, strict=False)), "origin long, start long")
    slot = slot_of(F.col("start") + F.col("number"), size, key)
    placed = sequences.join(F.broadcast(offsets), "origin").withColumn("slot", slot).withColumn("shard", F.floor(F.col("slot") / per_shard).cast("int"))
    width = id_bytes(end_id)

    @F.arrow_udf("binary")
    def record(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for packed in batches:
            yield pa.array([_record(by_use[unpack_numbers(data)], length, end_id, width) for data in packed.to_pylist()], pa.binary())

    ordered = placed.select("shard", "slot", "ids").repartitionById(-(-size // per_shard), "shard").sortWithinPartitions("slot")
    ordered.select(record("ids").cast("string")).write.text(folder)
    return placed.select("slot", "shard", "n_tokens", "keys")


def id_bytes(end_id: int) -> int:
    """Bytes of an id on disk."""
    return 2 if end_id < 1 << 16 else 4


def _record(own: np.ndarray, length: int, end_id: int, width: int) -> bytes:
    ids = np.full(length, end_id, dtype=f"<u{width}")
    ids[: len(own)] = own
    return ids.tobytes()


def read_slots(spark: SparkSession, folder: str, first: int, count: int, length: int, end_id: int, per_shard: int = 1 << 14) -> DataFrame:
    """Slots `first` to `first + count - 1` as (slot, ids), reading only the shards that hold them."""
    width = id_bytes(end_id)
    stride = length * width + _RECORD_END
    shards = range(first // per_shard, (first + count - 1) // per_shard + 1)
    files = spark.read.format("binaryFile").load([f"{folder}/part-{shard:05d}-*" for shard in shards])
    shard = F.regexp_extract("path", r"part-(\d+)-[^/]*$", 1).cast("long")
    inside = F.sequence(F.lit(0).cast("long"), (F.length("content") / stride).cast("long") - 1)
    slots = files.select("content", (shard * per_shard).alias("start"), F.explode(inside).alias("place"))
    record = F.substring("content", (F.col("place") * stride + 1).cast("int"), F.lit(length * width))
    return slots.withColumn("slot", F.col("start") + F.col("place")).where(F.col("slot").between(first, first + count - 1)).select("slot", record.alias("ids"))
