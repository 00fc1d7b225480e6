"""Batches of sequences of like length, with as little padding as possible.

Every sequence is padded to the upper limit of its length bucket. Which limits waste least follows from the histogram
of lengths of the whole corpus: dynamic programming over it finds the best choice of a given number of limits. Inside
a bucket, sequences form batches that fill a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.session import materialize

#: Parts in which the sequences of one bucket are numbered.
PARTS = 1024


def best_limits(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """At most `buckets` upper limits, among the given distinct lengths in ascending order, with the least padding."""
    sequences = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    size = len(lengths)
    if not size:
        return []
    # Padded tokens of the first i lengths in so many buckets; tokens themselves are the same for any choice.
    cost = lengths[np.arange(size)] * sequences[1:]
    cost = np.concatenate([[0], cost])
    choices = []
    for _ in range(min(buckets, size) - 1):
        best, choice = cost.copy(), np.zeros(size + 1, dtype=np.int64)
        for end in range(1, size + 1):
            total = cost[:end] + lengths[end - 1] * (sequences[end] - sequences[:end])
            choice[end] = int(np.argmin(total))
            best[end] = total[choice[end]]
        choices.append(choice)
        cost = best
    limits, end = [], size
    for choice in reversed(choices):
        limits.append(int(lengths[end - 1]))
        end = int(choice[end])
        if not end:
            return limits[::-1]
    return [int(lengths[end - 1]), *limits[::-1]]


def split_sequences(documents: DataFrame, length: Column, longest: int, key: str = "doc_id") -> DataFrame:
    """Sequences of at most `longest` tokens: key, part (from 0) and n_tokens. A null or zero length gives one sequence of 0."""
    counted = documents.select(F.col(key).alias(key), F.coalesce(length.cast("long"), F.lit(0)).alias("tokens"))
    parts = F.greatest(F.ceil(F.col("tokens") / longest), F.lit(1))
    split = counted.select(key, "tokens", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"))
    return split.select(key, F.col("part").cast("int").alias("part"), F.least(F.lit(longest), F.col("tokens") - F.col("part") * longest).cast("int").alias("n_tokens"))


def pack_batches(sequences: DataFrame, budget: int, buckets: int = 16, length: str = "n_tokens", key: str = "doc_id") -> DataFrame:
    """Adds to each sequence padded_length, batch (numbered within its padded length, from 0) and place (in the batch).

    A batch holds as many sequences as the budget allows at their padded length, and at least one. Lengths must be bounded,
    as from `split_sequences`. Columns of `sequences` with these names are replaced.
    """
    sequences = materialize(sequences)
    histogram = sequences.groupBy(length).count().orderBy(length).toArrow()
    limits = best_limits(histogram[length].to_numpy().astype(np.int64), histogram["count"].to_numpy(), buckets)
    if not limits:
        return sequences.withColumns({"padded_length": F.lit(0), "batch": F.lit(0).cast("long"), "place": F.lit(0)})
    # The row travels as one column, so that its own columns may have any names.
    rows = sequences.select(F.struct("*").alias("row"), F.col(length).alias("length"), F.xxhash64(key, *(["part"] if "part" in sequences.columns else [])).alias("hash"))
    padded = F.coalesce(*(F.when(F.col("length") <= limit, limit) for limit in limits))
    dealt = rows.select("row", padded.cast("int").alias("padded_length"), F.pmod("hash", F.lit(PARTS)).alias("deal"))
    sizes = dealt.groupBy("padded_length", "deal").count()
    before = Window.partitionBy("padded_length").orderBy("deal").rowsBetween(Window.unboundedPreceding, -1)
    offsets = F.broadcast(sizes.select("padded_length", "deal", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")))
    number = F.col("first") + F.row_number().over(Window.partitionBy("padded_length", "deal").orderBy(F.col("row")[key])) - 1
    room = F.greatest(F.floor(F.lit(budget) / F.greatest("padded_length", F.lit(1))), F.lit(1))
    numbered = dealt.join(offsets, ["padded_length", "deal"]).withColumn("number", number)
    own = [F.col("row")[name].alias(name) for name in sequences.columns if name not in ("padded_length", "batch", "place")]
    return numbered.select(*own, "padded_length", F.floor(F.col("number") / room).cast("long").alias("batch"), F.pmod("number", room).cast("int").alias("place"))
