"""Hard negatives: near misses of other labels, close below an anchor's best matches of its own label.

Anchors are clustered by direction. For all members of a cluster together, a row's inner product is bounded by its
length times the cosine of its angle to the cluster's centre, less the cluster's radius. Rows are kept in blocks.
Each block sorts its rows once for every cluster by that bound, and every member walks the shared list until the
bound certifies that nothing further down can enter its result. Blocks whose best bound is too low aren't visited
at all. Results are exact: the bounds save work and never leave out a match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtstats.session import written

SAMPLE_ANCHORS = 20_000  # from which the centres are computed; every anchor is then assigned to one
MOST_CLUSTERS = 64  # for vectors of one length
BLOCK_ROWS = 16_384  # most rows of a block, on average
LEAST_BLOCKS = 48  # so that a small table is searched by several tasks
WAVE_ANCHORS = 4_096  # most anchors that meet a block in one task, on average
ASK_AT_ONCE = 1_024  # anchors whose scores are in memory together
WALK_ROWS = 512  # rows of a list that are scored between two looks at the bound
SLACK = 1e-6  # for rounding in angles, as a share of both lengths
FAR = 2 ** 62  # beyond every score
FOUND = "anchor_id long, window int, vec_id long, score long"


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        low: int = 80, high: int = 100) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for every anchor and positive.

    ``vectors`` holds ``vec_id``, ``label`` and ``x``, a vector of whole numbers (see :func:`vectors.on_grid`); rows
    with a null among them take no part. Scores are inner products. An anchor's positives are its first
    ``positives`` other rows of the same label by falling score, ties to the smaller ``vec_id``. Each positive gets
    the first ``negatives`` rows of other labels whose score is between ``low`` and ``high`` per cent of its own; a
    positive without any has no row. "Other" means another ``vec_id``, and ids are expected not to repeat.
    Vectors of different lengths never meet. An empty table, or one without anchors, gives no rows.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("x").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", "x", F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    space = Space(rows)
    anchors = space.rows.where("anchor")

    window = lambda lowest: F.array(F.struct(F.lit(0).alias("no"), lowest.alias("low"), F.lit(FAR).alias("high")))
    near = space.search(anchors.withColumn("windows", window(F.lit(-FAR))), anchors, positives, True, at_home=True)
    reached = near.groupBy("anchor_id").agg(F.when(F.count("*") >= positives, F.min("score")).alias("reached"))
    asking = anchors.join(reached, anchors["vec_id"] == reached["anchor_id"], "left").withColumn(
        "windows", window(F.coalesce("reached", F.lit(-FAR)))).drop("anchor_id", "reached")
    best = written(space.search(asking, space.rows, positives, same_label=True), "positives")

    # The least and the greatest whole score within the percentages of the positive's score.
    bounds = F.struct(F.col("rank").alias("no"), (-F.floor(-low * F.col("score") / F.lit(100))).alias("low"),
                      F.floor(high * F.col("score") / F.lit(100)).alias("high"))
    windows = best.groupBy("anchor_id").agg(F.filter(F.collect_list(bounds), lambda w: w["low"] <= w["high"]).alias(
        "windows"))  # one for each positive
    asking = anchors.join(windows, anchors["vec_id"] == windows["anchor_id"]).drop("anchor_id")
    found = space.search(asking, space.rows, negatives, same_label=False)
    return found.select("anchor_id", F.col("window").alias("positive_rank"), "rank", F.col("vec_id").alias(
        "negative_id"), F.col("score").alias("negative_score")).join(best.select(
            "anchor_id", F.col("rank").alias("positive_rank"), F.col("vec_id").alias("positive_id"),
            F.col("score").alias("positive_score")), ["anchor_id", "positive_rank"]).select(
                "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


class Space:
    """Rows in blocks of similar direction, and how close each block comes to each cluster of anchors.

    ``rows`` adds ``cluster``, whose centre is nearest, ``angle`` to it, ``length``, ``block`` and ``wave``. What the
    driver keeps is one centre, radius and count for each cluster.
    """

    def __init__(self, rows: DataFrame):
        centres = self.centres = cluster_centres(rows.where("anchor").select("vec_id", "x"))
        assign = lambda batches: assigned(batches, centres)
        placed = written(rows.mapInPandas(assign, rows.select(
            "*", F.lit(0).alias("cluster"), F.lit(0.0).alias("angle"), F.lit(0.0).alias("length")).schema), "placed")
        of_clusters = placed.groupBy("cluster").agg(
            F.count("*").alias("rows"), F.count_if("anchor").alias("anchors"),
            F.max(F.when(F.col("anchor"), F.col("angle"))).alias("radius")).toPandas().set_index("cluster").reindex(
                range(len(centres))).fillna(0)
        radii = self.radii = of_clusters.radius.to_numpy()
        target = min(BLOCK_ROWS, -(-of_clusters.rows.sum() // LEAST_BLOCKS)) or 1
        blocks, members = np.ceil(of_clusters.rows / target).clip(1), of_clusters.anchors
        of_cluster = lambda values: F.get(F.array(*[F.lit(int(v)) for v in values]), F.col("cluster"))
        dealt = lambda among: F.pmod(F.xxhash64("vec_id"), F.greatest(of_cluster(among), F.lit(1)))
        self.waves = int(members.sum()) // WAVE_ANCHORS + 1
        self.rows = placed if not centres else placed.withColumns({
            "block": of_cluster(blocks.cumsum() - blocks) + dealt(blocks),
            "wave": F.floor((of_cluster(members.cumsum() - members) + dealt(members)) / WAVE_ANCHORS)})
        reach = lambda batches: block_bounds(batches, centres, radii)
        self.reach = None if not centres else written(self.rows.select("x", "length", "cluster", "block").mapInPandas(
            reach, "block long, home int, cluster int, reach double").groupBy("block", "home", "cluster").agg(
                F.max("reach").alias("reach")), "reach")

    def search(self, asking: DataFrame, rows: DataFrame, k: int, same_label: bool, at_home: bool = False) -> DataFrame:
        """``anchor_id, window, vec_id, score, rank``: the ``k`` best of ``rows`` in each of an anchor's ``windows``.

        A window is a number and the lowest and highest score that count. With ``at_home``, only blocks of the
        anchor's own cluster are looked at.
        """
        if not self.centres:
            return rows.sparkSession.createDataFrame([], FOUND + ", rank int")
        lowest = F.array_min(F.transform("windows", lambda w: w["low"]))
        in_reach = (F.col("reach") * F.col("length") >= lowest) & (F.lit(not at_home) | (F.col("home") == F.col("cluster")))
        visits = asking.drop("block", "anchor", "angle").join(self.reach, "cluster").where(in_reach).drop("reach", "home")
        met = written(visits.select("block", "wave").distinct(), "met")
        there = rows.select(*[F.col(c).alias(c) for c in ("vec_id", "label", "x", "block")]).join(met, "block")
        centres, radii = self.centres, self.radii

        def meet(there: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
            return search_block(there, asked, k, same_label, centres, radii)

        found = there.groupBy("block", "wave").cogroup(visits.groupBy("block", "wave")).applyInPandas(meet, FOUND)
        best = Window.partitionBy("anchor_id", "window").orderBy(F.col("score").desc(), "vec_id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def cluster_centres(anchors: DataFrame, rounds: int = 10) -> list[np.ndarray]:
    """Unit vectors in the middle of groups of anchors, by k-means on a bounded sample for each length of vector."""
    centres = []
    for length, n in sorted(anchors.groupBy(F.size("x")).count().collect()):
        sample = anchors.where(F.size("x") == length).orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ANCHORS).toPandas()
        x = directions(np.stack(sample.x).astype(float))
        middle = x[:min(MOST_CLUSTERS, int(np.ceil(np.sqrt(n / 2))), len(x))]
        for _ in range(rounds):
            nearest = (x @ middle.T).argmax(1)
            sums = np.zeros_like(middle)
            np.add.at(sums, nearest, x)
            middle = np.where(sums.any(1)[:, None], directions(sums), middle)
        centres += list(middle)
    return centres


def directions(x: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(x, axis=1, keepdims=True)
    return x / np.where(length > 0, length, 1)


def angles(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Between every row of ``x`` and every centre; a zero vector is at a right angle to all."""
    return np.arccos(np.clip(directions(x) @ np.atleast_2d(centres).T, -1, 1))


def of_length(centres: list[np.ndarray], length: int) -> np.ndarray:
    return np.array([c for c, centre in enumerate(centres) if len(centre) == length], int)


def assigned(batches: Iterator[pd.DataFrame], centres: list[np.ndarray]) -> Iterator[pd.DataFrame]:
    """Every row with its nearest cluster; rows as long as no anchor are left out, since none meets them."""
    for batch in batches:
        for length, part in batch.groupby(batch.x.str.len()):
            clusters = of_length(centres, length)
            if len(clusters):
                x = np.stack(part.x).astype(float)
                angle = angles(x, np.stack([centres[c] for c in clusters]))
                yield part.assign(cluster=clusters[angle.argmin(1)].astype("i4"), angle=angle.min(1),
                                  length=np.linalg.norm(x, axis=1))


def cosine_bound(x: np.ndarray, length: np.ndarray, centre: np.ndarray, radius: float) -> np.ndarray:
    """At least the inner product of each row with any unit vector within ``radius`` of ``centre``."""
    return length * (np.cos(np.maximum(angles(x, centre)[:, 0] - radius, 0)) + SLACK)


def block_bounds(batches: Iterator[pd.DataFrame], centres: list[np.ndarray], radii: np.ndarray) -> Iterator[pd.DataFrame]:
    """The greatest bound of a block's rows for each cluster of anchors with vectors as long as theirs."""
    for batch in batches:
        for (block, home), part in batch.groupby(["block", "cluster"]):
            x, length = np.stack(part.x).astype(float), part.length.to_numpy()
            clusters = of_length(centres, x.shape[1])
            yield pd.DataFrame({"block": block, "home": home, "cluster": clusters, "reach": [
                cosine_bound(x, length, centres[c], radii[c]).max() for c in clusters]})


def search_block(there: pd.DataFrame, asked: pd.DataFrame, k: int, same_label: bool, centres: list[np.ndarray],
                 radii: np.ndarray) -> pd.DataFrame:
    """What the anchors ``asked`` find among the rows of one block."""
    found = [pd.DataFrame({"anchor_id": [], "window": [], "vec_id": [], "score": []}, dtype="i8")]
    if len(there) and len(asked):
        ids, labels, x = there.vec_id.to_numpy(), there.label.to_numpy(), np.stack(there.x).astype(float)
        length = np.linalg.norm(x, axis=1)
        for cluster, members in asked.groupby("cluster"):
            bound = cosine_bound(x, length, centres[cluster], radii[cluster])
            order = np.argsort(-bound, kind="stable")
            for label, asking in members.groupby("label"):
                listed = order[(labels[order] == label) == same_label]
                for start in range(0, len(asking), ASK_AT_ONCE):
                    found.append(walk(asking.iloc[start:start + ASK_AT_ONCE], ids[listed], x[listed], bound[listed], k))
    return pd.concat(found)


def walk(asking: pd.DataFrame, ids: np.ndarray, x: np.ndarray, bound: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best rows in each window of each anchor, from a list of rows sorted by falling ``bound``."""
    each = np.repeat(np.arange(len(asking)), asking.windows.str.len())
    windows = [w for of_anchor in asking.windows for w in of_anchor]
    low, high = (np.array([w[end] for w in windows], np.int64) for end in ("low", "high"))
    own, q, length = asking.vec_id.to_numpy()[each], np.stack(asking.x).astype(float)[each], asking.length.to_numpy()[each]
    scores, best = np.full((len(each), k), -FAR), np.full((len(each), k), FAR)
    for start in range(0, len(ids), WALK_ROWS):
        least = np.maximum(low, scores[:, -1])
        walking = np.flatnonzero(bound[start] * length >= least)
        if not len(walking):
            break
        part = slice(start, start + WALK_ROWS)
        new = inner_products(q[walking], x[part])
        new[(new < least[walking, None]) | (new > high[walking, None]) | (ids[part] == own[walking, None])] = -FAR
        hit = (new > -FAR).any(0)
        if hit.any():
            new = np.hstack([scores[walking], new[:, hit]])
            new_ids = np.hstack([best[walking], np.broadcast_to(ids[part][hit], (len(walking), hit.sum()))])
            order = np.lexsort((new_ids, -new), axis=1)[:, :k]
            scores[walking], best[walking] = np.take_along_axis(new, order, 1), np.take_along_axis(new_ids, order, 1)
    row, place = np.nonzero(scores > -FAR)
    number = np.array([w["no"] for w in windows], "i4")
    return pd.DataFrame({"anchor_id": own[row], "window": number[row], "vec_id": best[row, place],
                         "score": scores[row, place]})


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, in floating point as long as that holds every partial sum."""
    longest = np.sqrt((a * a).sum(1).max() * (b * b).sum(1).max())
    if longest < 2 ** 52:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T
