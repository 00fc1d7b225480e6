"""Exact duplicates among new documents and all those seen before.

Digests of earlier texts are kept in a minimal perfect hash: a few bits for each digest lead to a slot of its own
among exactly as many slots. A slot holds the whole digest and which document stands for it. Any digest leads to some
slot, so a lookup compares all bytes there; digests that are not members group among themselves.

The index is a table of buckets, each small enough for one task. Copies are counted per digest before anything is
shuffled by digest, so a text with millions of copies costs no more than one row from each task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.word_hashing import mix
from tillstream.session import materialize

#: Digests in a bucket of the index, about.
BUCKET_DIGESTS = 50_000
_DIGEST = 32


def normalised_digest(text: Column | str) -> Column:
    """SHA-256 of a text with A-Z in lower case, as 32 bytes. Null counts as empty."""

    @F.arrow_udf("binary")
    def digest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            # Lower-casing bytes changes ASCII letters only.
            yield pa.array([hashlib.sha256((text or b"").lower()).digest() for text in texts.cast(pa.binary()).to_pylist()], pa.binary())

    return digest(F.col(text).cast("string") if isinstance(text, str) else text.cast("string"))


class PerfectHash:
    """A minimal perfect hash in levels: a digest takes the place it hits alone, others try again on the next level."""

    def __init__(self, bits: np.ndarray, sizes: list[int]) -> None:
        self.bits, self.sizes = bits, sizes
        self._rank = np.concatenate([[0], np.cumsum(bits)])

    @staticmethod
    def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        turn = np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))
        return (mix(digests[:, 1] + turn) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, digests: np.ndarray) -> PerfectHash:
        """For distinct digests, given as rows of four 64-bit numbers."""
        levels = []
        while len(digests):
            places = cls._places(digests, len(levels), 2 * len(digests))
            alone = np.bincount(places, minlength=2 * len(digests)) == 1
            levels.append(alone)
            digests = digests[~alone[places]]
        return cls(np.concatenate([*levels, np.zeros(0, bool)]), [len(level) for level in levels])

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each member; for others any slot, or -1."""
        slots = np.full(len(digests), -1, dtype=np.int64)
        open_rows, start = np.arange(len(digests)), 0
        for level, size in enumerate(self.sizes):
            places = start + self._places(digests[open_rows], level, size)
            hit = self.bits[places]
            slots[open_rows[hit]] = self._rank[places[hit]]
            open_rows, start = open_rows[~hit], start + size
        return slots


def _words(digests: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), dtype="<u8").reshape(-1, _DIGEST // 8)


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int")


def count_copies(rows: DataFrame) -> DataFrame:
    """One row for each distinct digest of (key, digest): digest, winner (the largest key) and copies."""
    return rows.groupBy("digest").agg(F.max("key").alias("winner"), F.count("*").alias("copies"))


def build_index(seen: DataFrame, buckets: int) -> DataFrame:
    """The index of distinct digests with winner and copies: one row for each bucket."""
    kind = seen.schema["winner"].dataType.simpleString()

    def build(table: pa.Table) -> pa.Table:
        digests = _words(table["digest"])
        index = PerfectHash.build(digests)
        order = np.empty(len(digests), dtype=np.int64)
        order[index.slots(digests)] = np.arange(len(digests))
        slots = table.take(pa.array(order))
        out = {"bucket": [table["bucket"][0].as_py()], "bits": [np.packbits(index.bits).tobytes()], "sizes": [index.sizes]}
        out |= {name: [slots[name].to_pylist()] for name in ("digest", "winner", "copies")}
        types = {"bucket": pa.int32(), "bits": pa.binary(), "sizes": pa.list_(pa.int32())}
        types |= {name: pa.list_(slots.schema.field(name).type) for name in ("digest", "winner", "copies")}
        return pa.table(out, schema=pa.schema(types))

    schema = f"bucket int, bits binary, sizes array<int>, digest array<binary>, winner array<{kind}>, copies array<long>"
    return seen.withColumn("bucket", _bucket(buckets)).groupBy("bucket").applyInArrow(build, schema)


def merge_into_index(index: DataFrame, new: DataFrame, buckets: int) -> DataFrame:
    """All groups of equal texts, seen or new: digest, winner and copies, after looking new digests up in the index."""
    kind = new.schema["winner"].dataType.simpleString()

    def merge(known: pa.Table, added: pa.Table) -> pa.Table:
        columns = ["digest", "winner", "copies"]
        added = added.select(columns)
        if not known.num_rows:
            return _with_earlier(added, pa.nulls(len(added), added.schema.field("winner").type), np.zeros(len(added), np.int64))
        slots = pa.table({name: known[name].combine_chunks().flatten() for name in columns})
        if not added.num_rows:
            return _with_earlier(slots, pa.nulls(len(slots), slots.schema.field("winner").type), np.zeros(len(slots), np.int64))
        sizes = known["sizes"][0].as_py()
        bits = np.unpackbits(np.frombuffer(known["bits"][0].as_py(), np.uint8), count=sum(sizes)).astype(bool)
        digests, stored = _words(added["digest"]), _words(slots["digest"])
        places = PerfectHash(bits, sizes).slots(digests)
        member = (places >= 0) & (stored[places] == digests).all(axis=1)
        earlier = np.where(member, places, 0)
        winners = slots["winner"].take(pa.array(earlier, mask=~member)).combine_chunks()
        copies = np.where(member, slots["copies"].to_numpy()[earlier], 0)
        rest = np.ones(len(slots), dtype=bool)
        rest[places[member]] = False
        unseen = slots.filter(pa.array(rest))
        untouched = _with_earlier(unseen, pa.nulls(len(unseen), unseen.schema.field("winner").type), np.zeros(len(unseen), np.int64))
        return pa.concat_tables([_with_earlier(added, winners, copies), untouched])

    schema = f"digest binary, winner {kind}, copies long, earlier_winner {kind}, earlier_copies long"
    new = new.withColumn("bucket", _bucket(buckets))
    merged = index.groupBy("bucket").cogroup(new.groupBy("bucket")).applyInArrow(merge, schema)
    return merged.select("digest", F.greatest("winner", "earlier_winner").alias("winner"), (F.col("copies") + F.col("earlier_copies")).alias("copies"))


def _with_earlier(groups: pa.Table, winners: pa.Array, copies: np.ndarray) -> pa.Table:
    return groups.append_column("earlier_winner", winners).append_column("earlier_copies", pa.array(copies, pa.int64()))


def exact_duplicates(documents: DataFrame, is_new: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row: its key, digest, keep_key (the largest key with an equal text) and group_size.

    Texts are equal if they are the same after lower-casing A-Z; null counts as empty. Rows for which `is_new` holds
    are looked up in an index of all others. Rows that repeat a key each count and each return; a null key stands for a
    group only if the group has no other. Other columns are left out.
    """
    # The cast lets all fields of a key with several be null, as functions on Arrow data return them.
    keys = F.col(key).cast(documents.schema[key].dataType.simpleString())
    rows = materialize(documents.select(keys.alias("key"), normalised_digest(text).alias("digest"), F.coalesce(is_new, F.lit(False)).alias("is_new")))
    buckets = 1 + rows.count() // BUCKET_DIGESTS
    index = build_index(count_copies(rows.where(~F.col("is_new"))), buckets)
    groups = merge_into_index(index, count_copies(rows.where("is_new")), buckets)
    return rows.join(groups, "digest").select(F.col("key").alias(key), "digest", F.col("winner").alias("keep_key"), F.col("copies").alias("group_size"))
