"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up one weight per term. A factorization machine also gives every term a short vector and adds
the inner product of each pair of terms in a document, so it learns that an insult next to a mention of a group says
more than either alone. Terms are whole words and word beginnings, hashed into a fixed number of slots; slots whose
share of toxic documents is no evidence either way are left out before training, which keeps long clean texts
from gathering noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.word_hashing import word_windows
from tillstream.session import materialize

#: Slots that terms are hashed into.
SLOTS = 1 << 20
#: Word beginnings of so many bytes are terms besides the whole word.
PREFIXES = (4, 5, 6, 7, 8)
#: Labelled documents the model is fitted on at most.
MAX_TRAINING_ROWS = 10_000


def _letters() -> tuple[np.ndarray, np.ndarray]:
    """Which bytes belong to words (letters, digits, all of UTF-8 beyond ASCII), and each byte in lower case."""
    inside = np.zeros(256, dtype=bool)
    inside[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    return inside, lower


def hashed_terms(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, slot) pairs of a batch, sorted by text; with `known`, of slots marked there only."""
    found = []
    for owners, words in word_windows(texts, *_letters()):
        for salt, longest in enumerate((None, *PREFIXES)):
            hashes = words.hashes(longest)
            if longest is None:
                keep = np.ones(len(hashes), dtype=bool)
            else:
                keep = words.ends - words.starts >= longest
            slots = ((hashes + np.uint64(salt * 0x9E3779B9)) >> np.uint64(44)).astype(np.int64)
            if known is not None:
                keep &= known[slots]
            found.append(np.unique(owners[keep] * SLOTS + slots[keep]))
    pairs = np.unique(np.concatenate(found)) if found else np.zeros(0, dtype=np.int64)
    return pairs // SLOTS, pairs % SLOTS


@dataclass
class FactorizationMachine:
    """A bias, one weight and one vector for each known slot."""

    known: np.ndarray
    place: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        owners, slots = hashed_terms(texts, self.known)
        terms = np.searchsorted(self.place, slots)
        size = len(texts)
        count = np.maximum(np.bincount(owners, minlength=size), 1)
        scale = 1 / np.sqrt(count)
        linear = np.bincount(owners, self.weights[terms], size)
        pairs = np.zeros(size)
        for factor in self.vectors.T:
            value = factor[terms]
            pairs += np.bincount(owners, value, size) ** 2 - np.bincount(owners, value**2, size)
        raw = self.bias + linear * scale + 0.5 * pairs * scale**2
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def fit_machine(rows: list[np.ndarray], toxic: np.ndarray, known: np.ndarray, factors: int = 4, epochs: int = 10, rate: float = 0.1, decay: float = 1e-4) -> FactorizationMachine:
    """Fits by stochastic gradient descent with a rate for each parameter, on the logistic loss.

    `rows` holds the known slots of each document. Without documents, every text scores one third.
    """
    place = np.flatnonzero(known)
    rows = [np.searchsorted(place, row) for row in rows]
    random = np.random.default_rng(7)
    weights, vectors = np.zeros(len(place)), random.normal(0, 0.05, (len(place), factors))
    bias = float(np.log((toxic.sum() + 1) / (len(toxic) - toxic.sum() + 2)))
    weight_steps, vector_steps, bias_steps = np.full(len(place), 1e-6), np.full(vectors.shape, 1e-6), 1e-6
    for _ in range(epochs):
        for row in random.permutation(len(toxic)):
            own = rows[row]
            x = 1 / np.sqrt(max(len(own), 1))
            v = vectors[own]
            total = v.sum(0)
            raw = bias + weights[own].sum() * x + 0.5 * x * x * (total @ total - (v * v).sum())
            error = 1 / (1 + np.exp(-min(max(raw, -30.0), 30.0))) - toxic[row]
            bias_steps += error * error
            bias -= rate * error / np.sqrt(bias_steps)
            if len(own):
                slope = error * x + decay * weights[own]
                weight_steps[own] += slope**2
                weights[own] -= rate * slope / np.sqrt(weight_steps[own])
                slope = error * x * x * (total - v) + decay * v
                vector_steps[own] += slope**2
                vectors[own] -= rate * slope / np.sqrt(vector_steps[own])
    return FactorizationMachine(known, place, bias, weights, vectors)


def labelled_sample(documents: DataFrame, labels: DataFrame, key: str, text: str, label: str, max_rows: int) -> DataFrame:
    """At most `max_rows` labelled texts as (text, label), chosen by the hash of the key and stored once.

    Labels are chosen before texts are read, so at most `max_rows` small rows go to every task and no text is shuffled
    but those of the sample.
    """
    usable = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(key, F.col(label).cast("int").alias("__label"))
    chosen = usable.orderBy(F.xxhash64(key), key, "__label").limit(max_rows)
    texts = documents.select(key, F.col(text).cast("string").alias("text")).join(F.broadcast(chosen), key)
    tasks = documents.sparkSession.sparkContext.defaultParallelism
    return materialize(texts.select("text", F.col("__label").alias("label")).limit(max_rows).repartition(tasks))


def train(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "label", max_rows: int = MAX_TRAINING_ROWS, least_evidence: float = 3.0) -> FactorizationMachine:
    """Fits a machine to the texts that `labels` marks by key (1 toxic, 0 not; others are left out).

    At most `max_rows` of them are used. Executors hash the terms; the driver receives the slots that say something
    about toxicity (at least `least_evidence` standard errors) and which of them each document has.
    """
    sample = labelled_sample(documents, labels, key, text, label, max_rows)

    def count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = np.asarray(batch["label"])
            owners, slots = hashed_terms(batch["text"])
            bad, good = (np.bincount(slots[labels[owners] == value], minlength=SLOTS) for value in (1, 0))
            seen = np.flatnonzero(bad + good)
            yield pa.RecordBatch.from_pydict({"slot": seen, "bad": bad[seen], "good": good[seen]})

    def known_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, slots = hashed_terms(batch["text"], known)
            offsets = np.searchsorted(owners, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["label"], pa.ListArray.from_arrays(offsets, pa.array(slots))], ["label", "slots"])

    totals = sample.agg(F.sum("label").alias("bad"), F.count("*").alias("rows")).first()
    all_bad, all_good = (totals["bad"] or 0) + 1.0, totals["rows"] - (totals["bad"] or 0) + 1.0
    bad, good = F.col("bad") + 0.5, F.col("good") + 0.5
    odds = F.log(bad / all_bad) - F.log(good / all_good)
    counted = sample.mapInArrow(count_slots, "slot long, bad long, good long").groupBy("slot").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    telling = counted.where(F.abs(odds) / F.sqrt(1 / bad + 1 / good) >= least_evidence).select("slot").toArrow()
    known = np.zeros(SLOTS, dtype=bool)
    known[telling["slot"].to_numpy()] = True
    rows = sample.mapInArrow(known_terms, "label int, slots array<long>").toArrow()
    order = sorted((slots.tobytes(), label) for slots, label in zip(map(_as_numbers, rows["slots"]), rows["label"].to_pylist(), strict=True))
    return fit_machine([np.frombuffer(slots, dtype=np.int64) for slots, _ in order], np.array([label for _, label in order], dtype=float), known)


def _as_numbers(slots: pa.ListScalar) -> np.ndarray:
    return np.asarray(slots.values, dtype=np.int64)


def toxicity_score(text: Column | str, machine: FactorizationMachine) -> Column:
    """The probability (0 to 1) that a text is toxic. Null and empty texts score as texts without any known term."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(machine.scores(texts))

    return score(F.col(text).cast("string") if isinstance(text, str) else text.cast("string"))
