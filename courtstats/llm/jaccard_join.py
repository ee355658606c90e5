"""Groups of documents linked by high Jaccard similarity of their word shingles, exactly.

1. Documents with equal shingle sets are one node, known by a digest of the set.
2. A pair that reaches the similarity differs in few shingles. Each set is cut by hash into more segments than
   that, so linked sets agree in some whole segments. Sets that share segments are tied together; the
   components of these ties hold every link, and most documents are in none. Below SEGMENTS_FROM the segments
   would be too small to tell sets apart. There, a set is known by its rarest shingles, so many that linked sets
   have one of them in common; sets that share one are tied only if their sketches allow a link, so a passage
   that many texts quote doesn't tie them all.
3. Inside the components, links are found by T-occurrence search: shingles index the sets of a group, and a
   set that shares enough with a query must occur in one of the query's shorter lists. Those are merged; the
   long ones are only probed, by binary search, for the candidates that are left (DivideSkip). Large components
   are cut into blocks whose pairs meet in separate tasks.
4. The components of the links are the result.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from fractions import Fraction
from math import ceil, floor

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtstats.functions.graph import connected_components
from courtstats.llm.license_scan import LOWER, UPPER
from courtstats.session import limit_text_batches, written

LOWER_CASE = bytes.maketrans(UPPER.encode(), LOWER.encode())
GROUP_SETS = 256, 4096  # least and most sets in a block of a large component, or about in a group of small ones
GROUPS = 32  # between the two, a table is searched in at least so many groups
SEGMENT_PARTS = 32  # tasks that may share the holders of one segment
LIGHT = 2  # segments of so few shingles tie sets in pairs only: a common passage may fill one by chance
SEGMENTS_FROM = Fraction(9, 10)  # the least similarity for which sets are cut into segments
FREQUENT = 2 ** 17  # shingles whose frequencies are known when the rarest ones of a set are picked
CROWD = 2 ** 14  # most sets with a common shingle whose sketches are compared; more are tied as they are
CROWDS_TOGETHER = 2 ** 13  # holders of such shingles, about, that a call compares
COUNTED_TOGETHER = 2 ** 22  # shingles, copies included, among which a task counts those that occur again
SIZE_STEP = 1.5  # sets whose sizes are within this factor are cut into the same number of segments
WHITE_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
MIX = np.uint64(0x9E3779B97F4A7C15)
BASE = np.uint64(0xD1342543DE82EF95)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 2 ** 64))


class Shingler:
    """Sets of word shingles as sorted 64-bit hashes.

    A word's hash is a polynomial of random values of its bytes; running sums of a whole text give all words'
    hashes at once.
    """

    def __init__(self, size: int):
        self.size = size
        values = np.random.default_rng(1).integers(0, 2 ** 64, 256, "u8")
        self.values = values[np.frombuffer(LOWER_CASE, "u1")]
        self.powers = self.inverse = np.ones(1, "u8")

    def __call__(self, text: str) -> np.ndarray:
        data = np.frombuffer(text.encode(), "u1")
        inside = np.concatenate([[False], ~WHITE_SPACE[data], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            return np.empty(0, "u8")
        while len(self.powers) < len(data):  # the known powers, times the next one, are as many again
            self.powers = np.concatenate([self.powers, self.powers * (self.powers[-1:] * BASE)])
            self.inverse = np.concatenate([self.inverse, self.inverse * (self.inverse[-1:] * BASE_INVERSE)])
        sums = np.concatenate([np.zeros(1, "u8"), np.cumsum(self.values[data] * self.powers[:len(data)], dtype="u8")])
        hashes = mixed((sums[ends] - sums[starts]) * self.inverse[starts])
        size = min(self.size, len(hashes))
        total = np.full(len(hashes) - size + 1, size, "u8")
        for k in range(size):
            total = (total ^ hashes[k:len(hashes) - size + 1 + k]) * MIX + np.uint64(k)
        total = np.sort(mixed(total))
        return total[np.concatenate([[True], total[1:] != total[:-1]])]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection that spreads 64-bit values."""
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


@functools.lru_cache(maxsize=2)
def shingler(size: int) -> Shingler:
    """One instance per Python worker, kept between tasks."""
    return Shingler(size)


def digest(shingles: np.ndarray) -> int:
    """A name for a set: a signed 64-bit hash; 0 for the empty set."""
    return xxhash.xxh64_intdigest(shingles.tobytes()) - 2 ** 63 if len(shingles) else 0


def size_classes(n: int, similarity: Fraction) -> list[tuple[int, int]]:
    """``(class, most shingles a linked pair there may differ in)`` for a set of ``n`` shingles.

    Class c holds pairs whose smaller set has a size from SIZE_STEP^c to SIZE_STEP^(c+1); a set takes part in
    its own class, and in the one below if a linked set may be that small.
    """
    classes, c = [], 0
    while SIZE_STEP ** (c + 1) <= n:
        c += 1
    smallest = ceil(similarity * n)
    for k in (c, c - 1):
        if k == c or k >= 0 and smallest < SIZE_STEP ** (k + 1):
            larger = floor(ceil(SIZE_STEP ** (k + 1)) / similarity)
            union_part = (1 - similarity) / (1 + similarity)
            classes.append((k, floor(union_part * (ceil(SIZE_STEP ** (k + 1)) + larger))))
    return classes


def signatures(shingles: np.ndarray, similarity: Fraction) -> np.ndarray:
    """Hashes of the set's segments, the light ones in pairs; two linked sets have at least one in common.

    Linked sets agree in at least three segments, two of which hold something: either one is not light, or
    two light ones make a pair.
    """
    out = []
    for size_class, differ in size_classes(len(shingles), similarity):
        segments = differ + 3
        segment = ((shingles >> np.uint64(20)) % np.uint64(segments)).astype(int)
        order = np.argsort(segment, kind="stable")
        first = np.flatnonzero(np.diff(segment[order], prepend=-1))
        held = segment[order][first]
        sums = np.add.reduceat(mixed(shingles[order] ^ MIX), first)
        if segments - len(held) > 1:  # too many of the segments that agree could be empty ones
            empty = np.setdiff1d(np.arange(segments), held)
            held, sums = np.concatenate([held, empty]), np.concatenate([sums, np.zeros(len(empty), "u8")])
        weight = np.bincount(segment, minlength=segments)
        names = mixed(mixed(sums + held.astype("u8")) ^ np.uint64(size_class + 1))
        light = names[weight[held] <= LIGHT]
        one, two = np.triu_indices(len(light), 1)
        out += [names[weight[held] > LIGHT], mixed(light[one] + light[two])]
    return np.concatenate(out)


def frequent_shingles(texts: DataFrame, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that many different sets hold, sorted, and how many sets were seen to hold each."""

    def counted(sets: dict[int, np.ndarray]) -> pa.RecordBatch:
        met, n = np.unique(np.concatenate([np.empty(0, "u8"), *sets.values()]), return_counts=True)
        top = np.argsort(-n, kind="stable")[:min(FREQUENT, np.count_nonzero(n > 1))]
        return pa.RecordBatch.from_arrays([pa.array(met[top].view("i8")), pa.array(n[top])], names=["shingle", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make, sets, size = shingler(shingle_words), {}, 0
        for text in (text.as_py() for batch in batches for text in batch.column(0)):
            shingles = make(text)
            size += len(shingles)
            sets[digest(shingles)] = shingles
            if size >= COUNTED_TOGETHER:
                yield counted(sets)
                sets, size = {}, 0
        yield counted(sets)

    found = texts.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(
        F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(FREQUENT).toArrow()
    met, n = found["shingle"].to_numpy().view("u8"), found["n"].to_numpy()
    order = np.argsort(met)
    return met[order], n[order]


def rarest(shingles: np.ndarray, similarity: Fraction, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The set's first shingles in an order common to all sets; two linked sets have at least one in common.

    A linked set lacks at most ``len(shingles) - ceil(similarity * len(shingles))`` of them. Any order gives all
    links; with rare shingles first, few other sets agree.
    """
    met, n = frequent
    known = np.zeros(len(shingles), "i8")
    if len(met):
        at = np.minimum(np.searchsorted(met, shingles), len(met) - 1)
        known = np.where(met[at] == shingles, n[at], 0)
    return shingles[np.argsort(known, kind="stable")[:len(shingles) - ceil(similarity * len(shingles)) + 1]]


def sketch(shingles: np.ndarray) -> bytes:
    """Whether the number of shingles in each of about as many hash buckets is odd, one bit a bucket."""
    buckets = max(8, 1 << (len(shingles) - 1).bit_length())
    return np.packbits(np.bincount((shingles & np.uint64(buckets - 1)).astype(int), minlength=buckets) & 1).tobytes()


def may_link(a: bytes, n_a: int, b: bytes, n_b: int, similarity: Fraction) -> bool:
    """False if two sets, given by sketch and size, differ in too many buckets to reach the similarity."""
    x, y = sorted((np.frombuffer(a, "u1"), np.frombuffer(b, "u1")), key=len)
    while len(y) > len(x):
        y = y[:len(y) // 2] ^ y[len(y) // 2:]
    return int(np.bitwise_count(x ^ y).sum()) * (1 + similarity) <= (1 - similarity) * (n_a + n_b)


def possible_ties(sketches: list[bytes], sizes: list[int], similarity: Fraction) -> list[tuple[int, int]]:
    """Pairs that ``may_link`` allows: as many as connect all sets that such pairs connect.

    A set is compared with one set of each group that has formed first, then with the rest of the groups it isn't in.
    """
    order = np.argsort(sizes, kind="stable")
    sizes, sketches = np.array(sizes)[order], [sketches[k] for k in order]
    widths = np.array([len(s) for s in sketches])  # grow with the sizes
    rows = {w: np.frombuffer(b"".join(s for s in sketches if len(s) == w), f"u{min(w, 8)}").reshape(-1, w // min(w, 8))
            for w in set(widths.tolist())}
    first = {1 << k: int(np.searchsorted(widths, 1 << k)) for k in range(int(widths[-1]).bit_length())}
    from_size = np.searchsorted(sizes, [ceil(similarity * n) for n in sizes.tolist()])
    more, less = similarity.denominator + similarity.numerator, similarity.denominator - similarity.numerator

    def near(query: int, others: np.ndarray) -> list[int]:
        mine, found = np.frombuffer(sketches[query], "u1"), []
        while len(others):
            width = len(mine)
            cut = np.searchsorted(others, first[width])
            if cut < len(others):
                same = others[cut:]
                differ = np.bitwise_count(rows[width][same - first[width]] ^ mine.view(f"u{min(width, 8)}")).sum(1, "i8")
                found += same[differ * more <= less * (sizes[same] + sizes[query])].tolist()
            others, mine = others[:cut], mine[:width // 2] ^ mine[width // 2:]
        return found

    group, is_last, ties = np.arange(len(sizes)), np.ones(len(sizes), bool), []
    for query in range(1, len(sizes)):
        start = from_size[query]
        for lasts in (True, False):
            others = start + np.flatnonzero((is_last[start:query] == lasts) & (group[start:query] != query))
            for other in near(query, others):
                if group[other] != query:
                    ties.append((int(order[other]), int(order[query])))
                    members = group == group[other]
                    group[members], is_last[members] = query, False
    return ties


def linked_pairs(sets: list[np.ndarray], similarity: Fraction, part: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect all sets which links connect, by T-occurrence search with DivideSkip.

    Pairs that earlier links connect already are not looked at. With ``part`` (0 or 1 for each set) only pairs
    across the parts matter.
    """
    values, lists = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(lists, kind="stable")
    ends = np.cumsum(np.bincount(lists, minlength=len(values)))
    holders, starts = owner[order], np.concatenate([[0], ends[:-1]])  # each inverted list is sorted
    ids = np.split(lists, np.cumsum([len(s) for s in sets])[:-1])
    sizes = np.array([len(s) for s in sets])
    group, links = np.arange(len(sets)), []
    for query in range(1, len(sets)):
        mine = ids[query][np.argsort(ends[ids[query]] - starts[ids[query]], kind="stable")]
        least = ceil(similarity * len(mine))  # a linked set shares so many of the query's shingles
        n_long = max(0, least - 1 - len(mine) // 20)  # these lists are probed only
        short, long = mine[:len(mine) - n_long], mine[len(mine) - n_long:]
        met = np.concatenate([holders[starts[v]:ends[v]] for v in short])
        shared = np.bincount(met[met < query], minlength=query)
        near = np.flatnonzero((shared >= least - n_long) & (group[:query] != group[query]))
        if part is not None:
            near = near[part[near] != part[query]]
        if not len(near):
            continue
        common, needed = shared[near], np.array([
            ceil(similarity * (len(mine) + n) / (1 + similarity)) for n in sizes[near].tolist()])
        for k, v in enumerate(long):
            hopeful = common + len(long) - k >= needed
            near, common, needed = near[hopeful], common[hopeful], needed[hopeful]
            if not len(near):
                break
            held = holders[starts[v]:ends[v]]
            common = common + (held[np.minimum(np.searchsorted(held, near), len(held) - 1)] == near)
        for other in near[common >= needed].tolist():
            if group[other] != group[query]:
                links.append((other, query))
                group[group == group[query]] = group[other]
    return links


def link_similar(docs: DataFrame, shingle_words: int = 3, percent: int = 90) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    A document's set holds its distinct runs of ``shingle_words`` words (lower-cased A-Z, white space between),
    or all its words as one run if they are fewer. Documents link when the intersection of their sets is at
    least ``percent`` per cent of the union; ``component_id`` is the least ``doc_id`` that links reach, itself
    included. Null and empty texts link with nothing. Rows with null ids take part and get the least id of their
    component, null if there is none. Repeated rows give a row each; other columns are ignored.
    """
    limit_text_batches(docs)
    similarity = Fraction(percent, 100)
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.coalesce("doc_id", F.xxhash64(text)).alias("row_key"), text.alias("text"))

    in_segments = similarity >= SEGMENTS_FROM
    frequent = None if in_segments else frequent_shingles(texts, shingle_words)

    def sign(shingles: np.ndarray) -> np.ndarray:
        return signatures(shingles, similarity) if in_segments else rarest(shingles, similarity, frequent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = shingler(shingle_words)
        for batch in batches:
            sets = [make(text.as_py()) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(s) for s in sets], pa.int64()), pa.array(map(digest, sets), pa.int64()),
                 pa.array([sign(s).view("i8") if len(s) else [] for s in sets], pa.list_(pa.int64())),
                 pa.array([None if in_segments or not len(s) else sketch(s) for s in sets], pa.binary())],
                names=["doc_id", "row_key", "n_shingles", "node", "signatures", "sketch"])

    columns = "doc_id long, row_key long, n_shingles long, node long, signatures array<long>, sketch binary"
    described = written(texts.mapInArrow(describe, columns), "shingle-sets")

    nodes = described.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("least"), F.count("*").alias("n"))
    # Equal sets are merged before they are cut up.
    sets = described.where("n_shingles > 0").select("node", "signatures").dropDuplicates(["node"])
    signed = sets.select("node", F.explode("signatures").alias("segment"))
    ties = _ties(signed) if in_segments else _ties_of_rarest(
        signed, described.where("n_shingles > 0").select("node", "n_shingles", "sketch"), similarity)
    groups = connected_components(ties, [], "a", "b")

    sized = groups.join(groups.groupBy("component").agg(F.count("*").alias("sets")), "component")
    chosen = written(described.groupBy("node").agg(F.min("row_key").alias("row_key")).join(sized, "node"),
                     "chosen-sets")  # a table of known size: while it is small, texts needn't be shuffled to find theirs
    links = _search_groups(texts, chosen, groups.count(), shingle_words, similarity)
    found = connected_components(links, [], "a", "b")

    members = nodes.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least_id = members.groupBy("component").agg(F.min("least").alias("component_id"), F.sum("n").alias("n"))
    named = written(members.select("node", "component").join(least_id.where("n > 1"), "component").select(
        "node", "component_id"), "named-sets")  # a table by itself, so that the join can split sets with many copies
    return described.select("doc_id", "n_shingles", "node").join(named, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _ties(segments: DataFrame) -> DataFrame:
    """``a, b``: few pairs of nodes that connect all nodes with a common segment (``node, segment``).

    A segment's holders are tied to the least among them, first within parts of a segment, so that no task gets
    all holders of a frequent one. A node tied to several others keeps the tie to the least, to which the others
    are tied in its place: many nodes with the same neighbours then leave one tie each.
    """
    part = F.pmod(F.xxhash64("node"), F.lit(SEGMENT_PARTS))
    is_first = F.col("node") == F.col("first")
    rest = F.when(is_first, F.lit(-1)).otherwise(part)  # the parts' first nodes meet in a part of their own
    ties = segments.withColumn("first", _least_node("segment", part)).select(
        F.when(is_first, _least_node("segment", rest)).otherwise(F.col("first")).alias("a"), F.col("node").alias("b"),
    ).where("a < b").distinct()
    ties = written(ties.withColumn("least", F.min("a").over(Window.partitionBy("b").orderBy("a"))), "ties")
    return ties.select(F.col("least").alias("a"), "b").unionByName(
        ties.where("least < a").select(F.col("least").alias("a"), F.col("a").alias("b"))).distinct()


def _ties_of_rarest(signed: DataFrame, sketches: DataFrame, similarity: Fraction) -> DataFrame:
    """``a, b``: ties by common shingles (``node, segment``), without pairs whose sketches rule a link out.

    Holders of a shingle are compared with each other, once where several shingles have the same holders.
    """
    shared = written(signed.groupBy("segment").agg(
        F.count("*").alias("n"), F.min("node").alias("low"), F.max("node").alias("high"), F.bit_xor("node").alias("all"),
    ).where("n > 1"), "shared-shingles")
    middle = F.col("all").bitwiseXOR(F.col("low")).bitwiseXOR(F.col("high"))
    pair = lambda a, b: F.struct(a.alias("a"), b.alias("b"))
    low, high = F.col("low"), F.col("high")
    pairs = shared.where("n <= 3").select(F.inline(F.when(F.col("n") == 2, F.array(pair(low, high))).otherwise(
        F.array(pair(low, high), pair(low, middle), pair(middle, high))))).distinct()

    @F.arrow_udf("boolean")
    def possible(a: pa.Array, n_a: pa.Array, b: pa.Array, n_b: pa.Array) -> pa.Array:
        return pa.array([may_link(*row, similarity) for row in zip(*(c.to_pylist() for c in (a, n_a, b, n_b)))], pa.bool_())

    known = sketches.dropDuplicates(["node"])
    of = lambda name: known.select(F.col("node").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                                   F.col("sketch").alias(f"sketch_{name}"))
    close = pairs.join(of("a"), "a").join(of("b"), "b").where(possible("sketch_a", "n_a", "sketch_b", "n_b")).select("a", "b")

    crowded = written(signed.join(shared.where("n > 3").select("segment", "n"), "segment"), "crowds")
    different = crowded.groupBy("segment").agg(
        F.count("*").alias("n"), F.bit_xor("node").alias("all"), F.bit_xor(F.xxhash64("node")).alias("mixed"),
    ).groupBy("n", "all", "mixed").agg(F.min("segment").alias("segment")).select("segment")
    crowded = crowded.join(different, "segment")
    calls = crowded.count() // CROWDS_TOGETHER + 1

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = [], []
        for _, crowd in rows.groupby("segment"):
            nodes = crowd.node.to_numpy()
            for one, two in possible_ties(crowd.sketch.tolist(), crowd.n_shingles.tolist(), similarity):
                a.append(min(nodes[one], nodes[two]))
                b.append(max(nodes[one], nodes[two]))
        return pd.DataFrame({"a": a, "b": b}, dtype="int64")

    compared = crowded.where(F.col("n") <= CROWD).select("segment", "node").join(known, "node").groupBy(
        F.pmod(F.xxhash64("segment"), F.lit(calls))).applyInPandas(compare, "a long, b long")
    return _ties(crowded.where(F.col("n") > CROWD)).unionByName(close).unionByName(compared).distinct()


def _least_node(*keys: str | Column) -> Column:
    """The least ``node`` of all rows with equal keys; a running value needs no buffer."""
    return F.min("node").over(Window.partitionBy(*keys).orderBy("node"))


def _search_groups(texts: DataFrame, chosen: DataFrame, n_sets: int, shingle_words: int,
                   similarity: Fraction) -> DataFrame:
    """``a, b``: links found inside each component of ``chosen`` (``node, row_key, component, sets``).

    Small components share a group with others. A larger one is cut into blocks, and each
    pair of blocks is a group, in which only pairs across the two are looked at.
    """
    size = min(max(n_sets // GROUPS, GROUP_SETS[0]), GROUP_SETS[1])
    large, blocks = F.col("sets") > size, F.ceil(F.col("sets") / size).cast("long")
    buckets = max(1, -(-n_sets // size))
    mine, other = F.col("block"), F.col("other")
    placed = texts.select("row_key", "text").join(chosen, "row_key").select(
        "node", "text", F.when(large, F.col("component")).otherwise(
            F.pmod(F.xxhash64("component"), F.lit(buckets))).alias("place"),
        F.when(large, F.pmod(F.xxhash64("node"), blocks)).otherwise(F.lit(0)).alias("block"),
        F.explode(F.sequence(F.lit(0), F.when(large, blocks - 1).otherwise(F.lit(0)))).alias("other"),
    ).select("node", "text", "place", F.least(mine, other).alias("i"), F.greatest(mine, other).alias("j"),
             (mine > other).cast("int").alias("part"))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        make, sets = shingler(shingle_words), {}
        for node, text, part in zip(group.node, group.text, group.part):
            if node not in sets:
                shingles = make(text)
                if digest(shingles) == node:  # else another text under the same id
                    sets[node] = (shingles, part)
        nodes = sorted(sets)
        across = None if group.i.iloc[0] == group.j.iloc[0] else np.array([sets[n][1] for n in nodes])
        links = linked_pairs([sets[n][0] for n in nodes], similarity, across) if len(nodes) > 1 else []
        return pd.DataFrame({"a": [nodes[a] for a, _ in links], "b": [nodes[b] for _, b in links]}, dtype="int64")

    return placed.groupBy("place", "i", "j").applyInPandas(search, "a long, b long")
