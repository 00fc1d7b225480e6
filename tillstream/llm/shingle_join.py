"""Groups of texts whose sets of word n-grams (shingles) overlap, by an exact Jaccard join.

Two sets that link differ in few shingles. Cut the range of hashes into more segments than that, and both sets have the
same content in at least one. So texts that share the content of a segment gather in candidate groups, and no
link leads out of a group. Of its segments, each set uses only those whose content is rarest, as many as it takes for
two sets that link to still have one in common. So phrases that many texts use do not tie unrelated texts together.

Inside a group, texts form a signature tree: leaves hold texts of like size, and each node knows the range of sizes and
a bitmap of all shingles below it. Two trees are walked together from the top. A pair of nodes is left alone if their
bitmaps have too few bits in common for any two texts below them to link, or if all these texts are linked already.
Pairs of leaves that remain are compared shingle by shingle.

Equal sets take part as one. Texts travel once, and only those that have a candidate.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.components import connected_components
from tillstream.llm.word_hashing import ascii_lower, mix, non_space_bytes, word_windows
from tillstream.session import materialize

#: Each class of sizes reaches this many times as far as the one below.
CLASS_RATIO = 1.5
#: Texts hashed at a time.
SLICE = 1000
#: Shingles in a cell, about: what one task compares at a time.
CELL_SHINGLES = 2_000_000
#: Texts of a divided group that all its cells hold, so that what links to them is linked across cells.
PIVOTS = 32
LEAF = 32
#: Shingles whose segments meet in one task, about.
PART_SHINGLES = 1 << 22
#: Texts, about, whose shingles tell which ones are common. This only ranks segments; it decides no link.
RANKING_TEXTS = 1 << 14
#: Common shingles that are told apart from the others, at most.
COMMON_SHINGLES = 1 << 16
COMMON_SLOTS = 1 << 20
#: Slots of the table that tells which texts may have a candidate.
KEY_SLOTS = 1 << 22
_BITS = 1 << 16


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's shingles: runs of `words` words, with A-Z in lower case.

    A text with fewer words has all of them as its one shingle; one without words, or a null, has none.
    """
    factors = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    for start in range(0, len(texts), SLICE):
        part = texts[start : start + SLICE]
        found = [(owners, each.hashes()) for owners, each in word_windows(part, non_space_bytes(), ascii_lower())]
        owners, hashes = (np.concatenate(each) for each in zip(*found, strict=True))
        padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
        combined = np.zeros(len(hashes), np.uint64)
        for i, factor in enumerate(factors):
            combined += padded[i : i + len(hashes)] * factor
        combined = mix(combined)
        bounds = np.searchsorted(owners, np.arange(len(part) + 1))
        for first, last in zip(bounds[:-1], bounds[1:], strict=True):
            if last - first >= words:
                yield np.unique(combined[first : last - words + 1])
            else:
                yield mix((hashes[first:last] * factors[: last - first]).sum(keepdims=True, dtype=np.uint64) + np.uint64(last - first)) if last > first else hashes[:0]


def _size_class(size: int) -> int:
    return ceil(log(size, CLASS_RATIO) - 1e-9)


def common_table(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How common shingles are, by the last bits of their hashes: 0 for all but those given."""
    table = np.zeros(COMMON_SLOTS, dtype=np.uint16)
    np.maximum.at(table, (shingles & np.uint64(COMMON_SLOTS - 1)).astype(np.int64), np.minimum(counts, 65535).astype(np.uint16))
    return table


def segment_keys(shingles: np.ndarray, percent: int, common: np.ndarray | None = None) -> np.ndarray:
    """Keys of a set of shingles such that any two sets that link have one in common.

    Sets of one size class have the same number of segments: more than the shingles in which two of them can differ
    and still link. A key stands for the content of one segment. A set takes part in its own class and, if a larger
    set could link with it, in that one's.

    If a set can differ from a partner in n shingles, all but n segments are equal in both. All sets rank segments by
    content alone: first those with a shingle that is not `common`, then those with more shingles. So the first of the
    equal ones is among the first n + 1 of either set, and the others need no key. Segments that are empty in both sets
    come last and say nothing. A set with too few others also gets a key that all such sets share; few do.
    """
    keys = []
    size = len(shingles)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)])
    spread = np.zeros(size, np.uint16) if common is None else common[(shingles & np.uint64(COMMON_SLOTS - 1)).astype(np.int64)]
    for number in range(_size_class(size), _size_class(100 * size // percent) + 1):
        largest = ceil(CLASS_RATIO**number)
        differing = 2 * largest * (100 - percent) // (100 + percent)
        segments = differing + 3 + differing // 12
        places = (np.arange(1, segments, dtype=np.float64) * (2.0**64 / segments)).astype(np.uint64)
        bounds = np.concatenate([[0], np.searchsorted(shingles, places), [size]])
        held = np.diff(bounds)
        full = np.flatnonzero(held)
        content = sums[bounds[full + 1]] - sums[bounds[full]]
        own = mix(content + mix(full.astype(np.uint64) + np.uint64(number << 40)))
        needed = (size + min(largest, 100 * size // percent)) * (100 - percent) // (100 + percent) + 1
        if len(full) < needed:
            keys.append(mix(np.array([number], np.uint64)))
        rank = np.lexsort((own, -held[full], np.minimum.reduceat(spread, bounds[full])))
        keys.append(own[rank[:needed]])
    return np.concatenate(keys)


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _code(digest: bytes) -> int:
    """A short name for a set. Sets that share one by chance only become candidates together."""
    return int.from_bytes(digest[:8], "little", signed=True)


def _profiles(texts: DataFrame, words: int) -> DataFrame:
    """For each text: key, shingles (their number), digest and code of the set."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests = [], []
            for own in shingle_sets(batch["text"], words):
                sizes.append(len(own))
                digests.append(_digest(own))
            columns = [batch["key"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(map(_code, digests), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "shingles", "digest", "code"])

    return texts.mapInArrow(profile, "key long, shingles long, digest binary, code long")


def _first_reached(owners: np.ndarray, segments: np.ndarray, size: int) -> np.ndarray:
    """For each of `size` owners the first one that shared segments lead to, itself included."""
    order = np.argsort(segments, kind="stable")
    again = np.diff(segments[order]) == 0
    shared = order[np.append(again, False) | np.append(False, again)] if len(order) else order
    owners, segments = owners[shared], np.unique(segments[shared], return_inverse=True)[1]
    first = np.arange(size)
    while len(owners):
        of_segment = np.full(int(segments.max()) + 1, size)
        np.minimum.at(of_segment, segments, first[owners])
        renewed = first.copy()
        np.minimum.at(renewed, owners, of_segment[segments])
        renewed = renewed[renewed]
        if np.array_equal(renewed, first):
            break
        first = renewed
    return first


def _common_shingles(texts: DataFrame, words: int, number: int) -> np.ndarray:
    """The table of shingles that several of some texts have, those texts being chosen evenly among all `number` of them."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in shingle_sets(batch["text"], words):
                yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64))], ["shingle"])

    some = texts.where(F.pmod(F.xxhash64("key"), F.lit(1 + number // RANKING_TEXTS)) == 0)
    counts = some.mapInArrow(each, "shingle long").groupBy("shingle").count().where("count > 2")
    found = counts.orderBy(F.desc("count"), "shingle").limit(COMMON_SHINGLES).toArrow()
    return common_table(found["shingle"].to_numpy().view(np.uint64), found["count"].to_numpy())


def _segments(texts: DataFrame, words: int, percent: int, common: np.ndarray) -> DataFrame:
    """(segment, code) of the sets of all texts.

    Sets of one batch that segments connect appear as one: the first of them has the segments of all. Each of the others
    shares one more segment with it, made from its own code.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {}
            for own in shingle_sets(batch["text"], words):
                code = _code(_digest(own))
                if len(own) and code not in found:
                    found[code] = segment_keys(own, percent, common)
            if not found:
                continue
            codes = np.fromiter(found, np.int64, len(found))
            owners = np.repeat(np.arange(len(codes)), [len(each) for each in found.values()])
            segments = np.concatenate(list(found.values())).view(np.int64)
            first = _first_reached(owners, segments, len(codes))
            segments, places = np.unique(segments, return_index=True)
            others = np.flatnonzero(first != np.arange(len(codes)))
            ties = mix(~codes[others].view(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_pydict(
                {"segment": np.concatenate([segments, ties, ties]), "code": np.concatenate([codes[first[owners[places]]], codes[others], codes[first[others]]])}
            )

    return texts.where("key is not null").mapInArrow(cut, "segment long, code long")


def _segment_links(segments: DataFrame, parts: int) -> DataFrame:
    """Links (a, b) that connect all codes which segments connect."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(batch["segment"].to_numpy(), batch["code"].to_numpy()) for batch in batches]
        if held:
            own, codes = (np.concatenate(each) for each in zip(*held, strict=True))
            del held
            codes, owners = np.unique(codes, return_inverse=True)
            first = _first_reached(owners, own, len(codes))
            linked = first != np.arange(len(codes))
            yield pa.RecordBatch.from_pydict({"a": codes[linked], "b": codes[first[linked]]})

    return segments.repartition(parts, "segment").mapInArrow(link, "a long, b long")


@dataclass
class _Node:
    """A part of a signature tree: the texts below, their sizes, and the bits of all their shingles."""

    texts: np.ndarray
    sizes: tuple[int, int]
    #: The most shingles of one text that share a bit with another of its own.
    hidden: int
    bits: np.ndarray
    below: list[_Node] = field(default_factory=list)


def _tree(sets: list[np.ndarray]) -> _Node:
    order = np.argsort([len(own) for own in sets], kind="stable")
    level = []
    for start in range(0, len(order), LEAF):
        texts, bits, hidden = order[start : start + LEAF], np.zeros(_BITS, dtype=bool), 0
        for text in texts:
            places = np.unique(sets[text] & np.uint64(_BITS - 1))
            bits[places] = True
            hidden = max(hidden, len(sets[text]) - len(places))
        level.append(_Node(texts, (len(sets[texts[0]]), len(sets[texts[-1]])), hidden, np.packbits(bits).view(np.uint64)))
    while len(level) > 1:
        level = [
            _Node(np.concatenate([n.texts for n in pair]), (pair[0].sizes[0], pair[-1].sizes[1]), max(n.hidden for n in pair), np.bitwise_or.reduce([n.bits for n in pair]), pair)
            for pair in (level[i : i + 2] for i in range(0, len(level), 2))
        ]
    return level[0]


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first of all sets that links lead to, itself included.

    Sets link if 100 * intersection >= percent * union.
    """
    root = np.arange(len(sets))

    def compare(a: _Node, b: _Node) -> None:
        members = np.union1d(a.texts, b.texts)
        sizes = np.array([len(sets[i]) for i in members])
        owners = np.repeat(np.arange(len(members)), sizes)
        _, column, times = np.unique(np.concatenate([sets[i] for i in members]), return_inverse=True, return_counts=True)
        several = times > 1
        column, owners = (np.cumsum(several) - 1)[column[several[column]]], owners[several[column]]
        held = np.zeros((len(members), int(several.sum())), dtype=np.float32)
        held[owners, column] = 1
        shared = (held @ held.T).astype(np.int64)
        linked = shared * (100 + percent) >= percent * (sizes[:, None] + sizes)
        while len(apart := np.argwhere(linked & (root[members][:, None] > root[members]))):
            one, other = root[members[apart[0]]]
            root[root == one] = other

    def walk(a: _Node, b: _Node) -> None:
        if b.sizes[0] * percent > a.sizes[1] * 100 or a.sizes[0] * percent > b.sizes[1] * 100:
            return
        most = int(np.bitwise_count(a.bits & b.bits).sum()) + min(a.hidden, b.hidden)
        if most * (100 + percent) < percent * (a.sizes[0] + b.sizes[0]):
            return
        if (root[a.texts] == root[a.texts[0]]).all() and (root[b.texts] == root[a.texts[0]]).all():
            return
        if not a.below and not b.below:
            compare(a, b)
        elif a is b:
            for i, one in enumerate(a.below):
                for other in a.below[i:]:
                    walk(one, other)
        elif len(a.texts) >= len(b.texts) and a.below:
            for one in a.below:
                walk(one, b)
        else:
            for other in b.below or [b]:
                walk(a, other)

    if len(sets) > 1:
        tree = _tree(sets)
        walk(tree, tree)
    return root


def _links(members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) inside each group of each cell, for members (cell, group, key); b is the smallest key reached."""

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by([("group", "ascending"), ("key", "ascending")])
        keys, groups = table["key"].to_numpy(), table["group"].to_numpy()
        sets = list(shingle_sets(table["text"].combine_chunks(), words))
        bounds = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(groups)]
        smallest = np.concatenate([keys[first + link_sets(sets[first:last], percent)] for first, last in zip(bounds[:-1], bounds[1:], strict=True)])
        return pa.table({"a": keys, "b": smallest}).filter(pa.array(keys != smallest))

    return _probable(texts, members).join(members, "key").select("cell", "group", "key", "text").groupBy("cell").applyInArrow(link, "a long, b long")


def _probable(texts: DataFrame, members: DataFrame) -> DataFrame:
    """The texts of members and a few others, so that fewer are shuffled: a table of fixed size marks hashes of keys."""
    slot = lambda key: F.pmod(F.xxhash64(key), F.lit(KEY_SLOTS))
    marked = np.zeros(KEY_SLOTS, dtype=bool)
    marked[members.select(slot("key").alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True
    packed = np.packbits(marked)

    @F.arrow_udf("boolean")
    def is_marked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for slots in batches:
            places = slots.to_numpy()
            yield pa.array((packed[places >> 3] >> (7 - (places & 7)).astype(np.uint8)) & 1 == 1)

    return texts.where(is_marked(slot("key")))


def shingle_groups(documents: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row: key, n_shingles and component_id, the smallest key reachable by links (its own included).

    Two texts link if 100 * intersection >= percent * union of their shingle sets. Texts without words link with
    nothing. Keys are whole numbers; rows that repeat a key count as linked with each other, and rows with a null
    key have no component. Other columns are left out.
    """
    texts = documents.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    rows = materialize(_profiles(texts, words))
    keyed = rows.where("shingles > 0 and key is not null")
    classes = keyed.groupBy("digest").agg(F.min("key").alias("node"), F.first("code").alias("code"), F.first("shingles").alias("shingles"))
    copies = keyed.select("key", "digest").join(classes.select("digest", "node"), "digest")
    number, total = keyed.agg(F.count("key"), F.sum("shingles")).first()
    common = _common_shingles(texts, words, number)
    groups = connected_components(_segment_links(_segments(texts, words, percent, common), 1 + (total or 0) // PART_SHINGLES)).select(F.col("node").alias("code"), F.col("component").alias("group"))
    members = groups.join(classes, "code").select("group", F.col("node").alias("key"), "shingles")
    alone = members.groupBy("group").count().where("count = 1")
    members = materialize(members.join(alone, "group", "left_anti"))
    links = _link_groups(members, texts, words, percent)

    same_text = copies.where("key > node").select(F.col("key").alias("a"), F.col("node").alias("b"))
    component = connected_components(links.unionByName(same_text)).select(F.col("node").alias("key"), "component")
    return rows.join(component, "key", "left").select(F.col("key").alias(key), F.col("shingles").alias("n_shingles"), F.coalesce("component", "key").alias("component_id"))


def _link_groups(members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links within the groups of (key, group, shingles) that connect all that links connect.

    Small groups share cells. Large ones are cut by size. A group that is still too large for one cell is dealt into several that all hold its pivots. What then is
    not linked to the largest part of the group is compared with the whole group.
    """
    members = _by_size(members, percent)
    sizes = members.groupBy("group").agg(F.sum("shingles").alias("all"))
    total = sizes.agg(F.sum("all")).first()[0] or 0
    small = F.pmod(F.xxhash64("group"), F.lit(1 + total // CELL_SHINGLES))
    sizes = sizes.withColumn("parts", F.ceil(F.col("all") / CELL_SHINGLES))
    members = members.join(sizes, "group")
    divided = members.where("parts > 1").withColumn("part", F.pmod(F.xxhash64("key"), "parts"))
    whole = members.where("parts = 1").select("key", "group", F.struct(F.lit(-1).cast("long").alias("group"), small.alias("part"), F.lit(0).cast("long").alias("rest")).alias("cell"))
    if divided.isEmpty():
        return materialize(_links(whole, texts, words, percent))
    pivots = divided.withColumn("place", F.row_number().over(Window.partitionBy("group").orderBy(F.xxhash64("key")))).where(F.col("place") <= PIVOTS)
    everywhere = pivots.select("key", "group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    dealt = divided.select("key", "group", "part").unionByName(everywhere).distinct()
    links = materialize(_links(whole.unionByName(dealt.select("key", "group", _cell("group", "part", F.lit(0)))), texts, words, percent))

    found = divided.join(connected_components(links).withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    largest = found.groupBy("group", "component").count().groupBy("group").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    rest = materialize(found.join(largest, "group").where("component <> main").select("key", "group", "parts", "shingles"))
    blocks = rest.groupBy("group").agg(F.ceil(F.sum("shingles") / CELL_SHINGLES).alias("blocks"))
    asked = rest.join(blocks, "group").select("key", "group", F.pmod(F.xxhash64("key", F.lit(1)), "blocks").alias("rest"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    answering = divided.join(blocks, "group").select("key", "group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("rest"), "part")
    both = asked.unionByName(answering.select(asked.columns)).distinct().select("key", "group", _cell("group", "part", F.col("rest") + 1))
    return links.unionByName(materialize(_links(both, texts, words, percent)))


def _by_size(members: DataFrame, percent: int) -> DataFrame:
    """Members with groups too large for one cell cut by size into groups that overlap, so that links stay inside one.

    Sizes go in steps of the most by which two sets that link differ. A group holds two neighbouring steps.
    """
    large = members.groupBy("group").agg((F.sum("shingles") > CELL_SHINGLES).alias("large"))
    members = members.join(large, "group")
    step = F.floor(F.log(F.col("shingles").cast("double")) / (log(100 / percent) * 1.0001))
    cut = members.where("large").select("key", "group", "shingles", F.explode(F.array(step - 1, step)).alias("step"))
    cut = cut.select("key", F.xxhash64("group", "step").alias("group"), "shingles")
    return materialize(members.where("not large").select("key", "group", "shingles").unionByName(cut))


def _cell(group: str, part: str, rest: Column) -> Column:
    return F.struct(F.col(group).alias("group"), F.col(part).alias("part"), rest.cast("long").alias("rest")).alias("cell")
