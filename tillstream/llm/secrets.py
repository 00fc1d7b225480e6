"""Finding secrets in texts with many patterns, helped by an inverted index of trigrams.

For each pattern a Boolean query is derived that every match must satisfy: one of several sets of trigrams, all of
which the text must hold. Each batch of texts is indexed once for the trigrams that the queries name. Intersecting
their postings gives the few texts on which a pattern is run. Patterns without mandatory trigrams run on all texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import product
from re import _constants as op
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Finite sets of strings and queries beyond this size are not followed further.
MAX_ALTERNATIVES = 64
#: Bytes of text indexed at a time.
WINDOW = 1 << 22


@dataclass(frozen=True)
class Rule:
    """A kind of secret. A match counts if `group` of it has at least `least` characters.

    Patterns are matched against UTF-8 bytes, so they should name ASCII characters only.
    """

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    any_case: bool = False

    def compiled(self) -> re.Pattern[bytes]:
        return re.compile(self.pattern.encode(), re.IGNORECASE if self.any_case else 0)


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", least=12, group=2, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    Rule("hex", r"[0-9a-f]+", least=16),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    Rule("host_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
)

Query = frozenset[frozenset[str]]
_ANYTHING: Query = frozenset([frozenset()])


def _trigrams(strings: set[str]) -> Query:
    return frozenset(frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings)


def _both(a: Query, b: Query) -> Query:
    if len(a) * len(b) > MAX_ALTERNATIVES:
        return a if len(a) <= len(b) and a != _ANYTHING else b
    return frozenset(x | y for x, y in product(a, b))


def _analyse(items: parser.SubPattern | list) -> tuple[set[str] | None, Query]:
    """All strings that a part of a pattern matches, if they are few, and what every match must hold."""
    run, must, finite = {""}, _ANYTHING, True
    for kind, value in items:
        strings, query = _analyse_item(kind, value)
        if strings is not None and len(run) * len(strings) <= MAX_ALTERNATIVES:
            run = {a + b for a, b in product(run, strings)}
            continue
        must = _both(_both(must, _trigrams(run)), query if strings is None else _trigrams(strings))
        run, finite = {""}, False
    return (run if finite else None), _both(must, _trigrams(run))


def _analyse_item(kind: object, value: object) -> tuple[set[str] | None, Query]:
    if kind is op.LITERAL:
        return {chr(value).lower()}, _ANYTHING
    if kind is op.IN and len(value) <= 4 and all(k is op.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}, _ANYTHING
    if kind is op.SUBPATTERN:
        return _analyse(value[-1])
    if kind is op.BRANCH:
        parts = [_analyse(part) for part in value[1]]
        if all(strings is not None for strings, _ in parts):
            return set().union(*(strings for strings, _ in parts)), _ANYTHING
        return None, frozenset().union(*(query for _, query in parts))
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT):
        least, most, part = value
        strings, query = _analyse(part)
        if (least, most) == (0, 1) and strings is not None:
            return strings | {""}, _ANYTHING
        return None, query if least else _ANYTHING
    return None, _ANYTHING


@lru_cache(maxsize=256)
def trigram_query(pattern: str) -> Query | None:
    """Sets of lower-case trigrams of which any match holds one set whole; None if a match need not hold any."""
    _, query = _analyse(parser.parse(pattern))
    return None if frozenset() in query else query


class TrigramIndex:
    """For each of the given trigrams, in any case of letters, the texts of a batch that hold it."""

    def __init__(self, texts: list[bytes], trigrams: set[str]) -> None:
        lower = np.arange(256, dtype=np.uint32)
        lower[65:91] += 32
        codes = np.array(sorted(int.from_bytes(t.encode("latin-1"), "big") for t in trigrams), dtype=np.int64)
        wanted = np.zeros(1 << 24, dtype=bool)
        wanted[codes] = True
        ends = np.cumsum([len(text) for text in texts], dtype=np.int64)
        joined = np.frombuffer(b"".join(texts), dtype=np.uint8)
        found = [np.zeros(0, dtype=np.int64)]
        for start in range(0, len(joined), WINDOW):
            part = lower[joined[start : start + WINDOW + 2]]
            here = (part[:-2] << 16) | (part[1:-1] << 8) | part[2:]
            places = np.flatnonzero(wanted[here])
            owners = np.searchsorted(ends, places + start, side="right")
            found.append(np.unique(here[places].astype(np.int64) * len(texts) + owners))
        pairs = np.unique(np.concatenate(found))
        bounds = np.searchsorted(pairs, codes * len(texts)), np.searchsorted(pairs, (codes + 1) * len(texts))
        self._postings = {int(code): pairs[a:b] - int(code) * len(texts) for code, a, b in zip(codes, *bounds, strict=True)}

    def candidates(self, query: Query) -> np.ndarray:
        """The texts that hold all trigrams of one of the sets."""
        sets = (reduce(np.intersect1d, (self._postings[int.from_bytes(t.encode("latin-1"), "big")] for t in every)) for every in query)
        return reduce(np.union1d, sets)


def find_batch(texts: list[str | None], rules: tuple[Rule, ...] = RULES) -> list[list[tuple[str, int, int]]]:
    """(kind, start, end) of the secrets in each text, in code points, by start and then the order of rules."""
    data = [(text or "").encode() for text in texts]
    queries = [trigram_query(rule.pattern) for rule in rules]
    index = TrigramIndex(data, {t for query in queries if query for every in query for t in every})
    found: dict[int, list[tuple[int, int, int]]] = {}
    for order, (rule, query) in enumerate(zip(rules, queries, strict=True)):
        pattern = rule.compiled()
        for owner in range(len(data)) if query is None else index.candidates(query).tolist():
            spans = [(m.start(), order, m.end()) for m in pattern.finditer(data[owner]) if m.end(rule.group) - m.start(rule.group) >= rule.least]
            if spans:
                found.setdefault(owner, []).extend(spans)
    out: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    for owner, spans in found.items():
        # Bytes that don't continue a character, counted up to each place.
        points = np.concatenate([[0], np.cumsum((np.frombuffer(data[owner], dtype=np.uint8) & 0xC0) != 0x80)])
        out[owner] = [(rules[order].kind, int(points[start]), int(points[end])) for start, order, end in sorted(spans)]
    return out


def secrets(text: Column | str, rules: tuple[Rule, ...] = RULES) -> Column:
    """The secrets in a whole text: an array of kind, start and end (exclusive) in code points, by start.

    Matches of one rule do not overlap; those of different rules may. Null and empty texts have none.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = find_batch(texts.to_pylist(), rules)
            yield pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in row] for row in rows], type=kind)

    return find(F.col(text).cast("string") if isinstance(text, str) else text.cast("string"))


def redact(text: Column, found: Column) -> Column:
    """The text with each secret replaced by its kind in brackets; where secrets overlap, the first stands for all."""
    begin = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    step = lambda state, span: F.when(
        span["start"] >= state["at"],
        F.struct(F.concat(state["done"], F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit("["), F.upper(span["kind"]), F.lit("]")).alias("done"), span["end"].alias("at")),
    ).otherwise(F.struct(state["done"].alias("done"), F.greatest(state["at"], span["end"]).alias("at")))
    finish = lambda state: F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(found) > 0, F.aggregate(found, begin, step, finish)).otherwise(text)
