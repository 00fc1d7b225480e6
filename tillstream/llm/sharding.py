"""Shards of near-equal size that keep equal texts together.

Groups of equal texts are put in one fixed order and cut into contiguous shards. The smallest capacity that works is
found by binary search: a capacity works if filling shards greedily, each up to the capacity, needs no more shards than
there are. Only sums at a bounded number of places along the order reach the driver. Where that is too coarse to
tell which capacity is smallest, the places around the possible cuts are read again in finer steps.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.session import materialize

#: Places along the order that the driver sees at a time, about.
STEPS = 1 << 14
#: Ranges of the order that running sums are computed in, for each power of two of sizes.
RANGES = 256
#: Parts that the rows of one group of equal texts are numbered in.
SALTS = 1024


class Profile:
    """Where groups end along the order, as far as known: intervals [first, last] that hold `count` ends each."""

    def __init__(self, first: np.ndarray, last: np.ndarray, count: np.ndarray) -> None:
        order = np.argsort(last)
        self.first, self.last, self.count = first[order], last[order], count[order]

    def last_end(self, limit: int, hopeful: bool) -> int:
        """The last end at or before `limit`: one that surely exists or, if hopeful, the furthest that might."""
        at = int(np.searchsorted(self.first, limit, side="right")) - 1
        if at < 0:
            return 0
        if limit >= self.last[at]:
            return int(self.last[at])
        return limit if hopeful and self.count[at] > 2 else int(self.first[at])

    def cuts(self, capacity: int, shards: int, hopeful: bool) -> list[int]:
        """Where greedy filling ends each shard."""
        ends = [0]
        for _ in range(shards):
            ends.append(max(ends[-1], self.last_end(ends[-1] + capacity, hopeful)))
        return ends[1:]

    def smallest_capacity(self, shards: int, hopeful: bool) -> int:
        total = int(self.last[-1])
        low, high = -(-total // shards), total
        while low < high:
            middle = (low + high) // 2
            if self.cuts(middle, shards, hopeful)[-1] == total:
                high = middle
            else:
                low = middle + 1
        return low


def _profile(ends: DataFrame, ranges: list[tuple[int, int]]) -> Profile:
    """Group ends within the given ranges, in about STEPS intervals."""
    width = max(1, sum(b - a for a, b in ranges) // STEPS)
    inside = [F.col("end").between(a, b) for a, b in ranges]
    condition = inside[0]
    for each in inside[1:]:
        condition |= each
    found = ends.where(condition).groupBy(F.floor(F.col("end") / width).alias("step")).agg(F.min("end").alias("first"), F.max("end").alias("last"), F.count("*").alias("count")).toArrow()
    return Profile(*(found[name].to_numpy() for name in ("first", "last", "count")))


def balanced_cuts(ends: DataFrame, shards: int) -> list[int]:
    """The ends of contiguous shards whose largest is as small as it can be.

    `ends` has a column `end`: the running sum of sizes up to and with each group, all different.
    """
    total = ends.agg(F.max("end")).first()[0]
    if not total:
        return [0] * shards
    profile = _profile(ends, [(0, total)])
    while (low := profile.smallest_capacity(shards, True)) < (high := profile.smallest_capacity(shards, False)):
        spans = list(zip(profile.cuts(low, shards, False), profile.cuts(high, shards, True), strict=True))
        touched = np.zeros(len(profile.last), dtype=bool)
        for a, b in spans:
            touched |= (profile.last >= a) & (profile.first <= b)
        coarse = touched & (profile.count > 2)
        finer = _profile(ends, _merged(profile.first[coarse], profile.last[coarse]))
        profile = Profile(*(np.concatenate([getattr(profile, name)[~coarse], getattr(finer, name)]) for name in ("first", "last", "count")))
    return profile.cuts(high, shards, False)


def _merged(first: np.ndarray, last: np.ndarray) -> list[tuple[int, int]]:
    return [(int(a), int(b)) for a, b in zip(first, last, strict=True)]


def running_ends(groups: DataFrame, sizes: list[str]) -> DataFrame:
    """Adds end_<name> for each size: its sum over all groups up to and with this one, large groups first.

    Small groups at the end fill shards evenly. Groups of like size are ordered by hash and dealt into ranges by it; sums
    run within each range and then over the few ranges.
    """
    like = F.lit(64) - F.floor(F.log2(sizes[0])).cast("int")
    ranged = groups.withColumn("range", like * RANGES + F.pmod(F.xxhash64("digest"), F.lit(RANGES)))
    inner = Window.partitionBy("range").orderBy("digest")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("range").agg(*(F.sum(name).alias(f"all_{name}") for name in sizes))
    totals = totals.select("range", *(F.coalesce(F.sum(f"all_{name}").over(before), F.lit(0)).alias(f"before_{name}") for name in sizes))
    summed = ranged.withColumns({f"end_{name}": F.sum(name).over(inner) for name in sizes})
    return summed.join(totals, "range").withColumns({f"end_{name}": F.col(f"end_{name}") + F.col(f"before_{name}") for name in sizes}).drop("range", *(f"before_{name}" for name in sizes))


def assign_shards(documents: DataFrame, shards: int, size: Column, group: Column, key: str = "doc_id", columns: dict[str, Column] | None = None) -> DataFrame:
    """For each row: key, size, the further `columns`, shard (from 0) and slot (its place in the shard, from 0).

    Rows with an equal `group` (any value that hashes evenly, such as a digest) share a shard. The largest shard is as
    small as that allows in the fixed order. Sizes must be at least 1. Null keys and repeated rows count like all others.
    """
    further = columns or {}
    rows = documents.select(F.col(key).alias("key"), size.cast("long").alias("size"), group.alias("digest"), *(column.alias(name) for name, column in further.items()))
    rows = materialize(rows.withColumn("salt", F.pmod(F.xxhash64("key"), F.lit(SALTS))))
    parts = rows.groupBy("digest", "salt").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    groups = materialize(running_ends(parts.groupBy("digest").agg(F.sum("size").alias("size"), F.sum("rows").alias("rows")), ["size", "rows"]))
    cuts = balanced_cuts(groups.select(F.col("end_size").alias("end")), shards)
    shard = sum((F.col("end_size") > cut).cast("int") for cut in cuts[:-1]) if shards > 1 else F.lit(0)
    placed = groups.select("digest", shard.cast("int").alias("shard"), (F.col("end_rows") - F.col("rows")).alias("first"))
    starts = placed.groupBy("shard").agg(F.min("first").alias("start"))
    placed = placed.join(F.broadcast(starts), "shard").select("digest", "shard", (F.col("first") - F.col("start")).alias("first"))
    earlier = Window.partitionBy("digest").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("earlier", F.coalesce(F.sum("rows").over(earlier), F.lit(0))).join(placed, "digest").select("digest", "salt", "shard", (F.col("first") + F.col("earlier")).alias("first"))
    numbered = rows.withColumn("number", F.row_number().over(Window.partitionBy("digest", "salt").orderBy("key")) - 1)
    return numbered.join(offsets, ["digest", "salt"]).select(F.col("key").alias(key), "size", *further, "shard", (F.col("first") + F.col("number")).cast("long").alias("slot"))
