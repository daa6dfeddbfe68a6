"""Hard negatives for contrastive training: near matches of another label, found with a multiway hyperplane tree.

Vectors get an extra coordinate that makes all of them equally long, and anchors get a 0 there, so a larger inner
product is a smaller distance, and a window of scores is an annulus around the anchor.

* *Tree.* Each node has several split points, and a vector goes to the nearest, which cuts space by hyperplanes. For
  every split point and every sibling subtree the tree stores the smallest and largest distance between them, over all
  rows.
* *Eliminate.* By the triangle inequality, an annulus around an anchor confines the distance to each split point. A
  sibling whose stored range misses that interval holds no match, and the anchor is not sent there.
* *Exact leaves.* What is left is compared row by row, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelane.settings import checkpointed

#: Split points of a node. The tree has two levels, so there are SPLITS ** 2 leaves.
SPLITS = 16
#: Vectors that split points are chosen from. They also give every search a first bound.
SAMPLE = 4096
#: Searches and vectors that meet in one task, and searches that are scored at once.
BLOCK_ROWS = 8192
SCORED = 256

_ROW = "id long, label long, vector array<long>"
_SEARCH = f"{_ROW}, positive_id long, low long, high long"


def _matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of equal width; what a shorter vector lacks is 0."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    square = (points**2).sum(1)[:, None] + (others**2).sum(1) - 2 * points @ others.T
    return np.sqrt(np.maximum(square, 0))


def _spread(points: np.ndarray) -> np.ndarray:
    """Split points: each is the one farthest from those chosen before."""
    chosen = [0]
    apart = _distances(points, points[:1])[:, 0]
    while len(chosen) < SPLITS:
        chosen.append(int(np.argmax(apart)))
        apart = np.minimum(apart, _distances(points, points[chosen[-1:]])[:, 0])
    return points[chosen]


class HyperplaneTree:
    """Two levels of split points, and for every node the ranges between its split points and subtrees."""

    def __init__(self, sample: np.ndarray, longest: float) -> None:
        self.longest = longest
        sample = self.lifted(sample) if len(sample) else np.zeros((1, sample.shape[1] + 1))
        top = _spread(sample)
        near = _distances(sample, top).argmin(1)
        self.points = np.stack([top, *[_spread(sample[near == k] if (near == k).any() else top[k : k + 1]) for k in range(SPLITS)]])
        self.nearest = np.full((SPLITS + 1, SPLITS, SPLITS), np.inf)  # node, split point, subtree
        self.farthest = np.full((SPLITS + 1, SPLITS, SPLITS), -np.inf)

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        vectors = vectors.astype(float)
        return np.column_stack([vectors, np.sqrt(np.maximum(self.longest - (vectors**2).sum(1), 0))])

    def descend(self, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each node: its number, the rows that reach it, their distances to its split points, and where they go."""
        vectors = self.lifted(vectors)
        apart = _distances(vectors, self.points[0])
        goes = apart.argmin(1)
        yield 0, np.arange(len(vectors)), apart, goes
        for k in range(SPLITS):
            rows = np.flatnonzero(goes == k)
            if len(rows):
                apart = _distances(vectors[rows], self.points[k + 1])
                yield k + 1, rows, apart, apart.argmin(1)

    def leaves(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which leaves can hold a vector whose score with the anchor is between ``low`` and ``high``."""
        flat = np.column_stack([anchors.astype(float), np.zeros(len(anchors))])
        square = (flat**2).sum(1) + self.longest
        slack = 1e-6 * np.sqrt(square) + 1e-3  # covers rounding
        outer, inner = (np.sqrt(np.maximum(square - 2 * score, 0)) for score in (low, high))
        outer, inner = (outer + slack)[:, None], (inner - slack)[:, None]
        open_ = []
        for node in range(SPLITS + 1):
            apart = _distances(flat, self.points[node])
            least, most = np.maximum(inner - apart, apart - outer), apart + outer
            open_.append(((self.farthest[node] >= least[:, :, None]) & (self.nearest[node] <= most[:, :, None])).all(1))
        return np.concatenate([open_[0][:, k : k + 1] & open_[k + 1] for k in range(SPLITS)], 1)


def _ranges(rows: DataFrame, tree: HyperplaneTree, width: int) -> None:
    """Store in the tree the ranges over all rows; the table of them has a fixed size."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near, far = tree.nearest.copy(), tree.farthest.copy()
        for batch in batches:
            for node, _, apart, goes in tree.descend(_matrix(batch.column(0), width)):
                for k in np.unique(goes):
                    near[node, :, k] = np.minimum(near[node, :, k], apart[goes == k].min(0))
                    far[node, :, k] = np.maximum(far[node, :, k], apart[goes == k].max(0))
        met = np.flatnonzero(np.isfinite(near))
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(near.ravel()[met]), pa.array(far.ravel()[met])], ["place", "near", "far"])

    found = rows.select("vector").mapInArrow(measure, "place long, near double, far double")
    table = found.groupBy("place").agg(F.min("near").alias("near"), F.max("far").alias("far")).toPandas()
    tree.nearest.ravel()[table["place"]], tree.farthest.ravel()[table["place"]] = table["near"], table["far"]


def _matches(scores: np.ndarray, own: pa.Table, ids: np.ndarray, labels: np.ndarray, other_label: bool) -> np.ndarray:
    """Which candidates count for each search: by label, score window, and not the anchor itself."""
    label, anchor, low, high = (own[c].to_numpy()[:, None] for c in ("label", "id", "low", "high"))
    return ((labels != label) if other_label else (labels == label) & (ids != anchor)) & (scores >= low) & (scores <= high)


def _best(searches: DataFrame, leaves: DataFrame, tree: HyperplaneTree, sample: pa.Table, width: int, k: int, other_label: bool) -> DataFrame:
    """The ``k`` best candidates of each search, by descending score, then id: ``(id, positive_id, found, score, rank)``."""
    exact = np.float64 if tree.longest < 2**52 else np.int64  # sums of whole numbers below that are exact in doubles

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ids, labels = _matrix(sample["vector"], width).astype(exact), sample["id"].to_numpy(), sample["label"].to_numpy()
        for batch in (b.slice(at, SCORED) for b in batches for at in range(0, b.num_rows, SCORED)):
            own = pa.Table.from_batches([batch])
            anchors = _matrix(own["vector"], width)
            low, high = (own[c].to_numpy().astype(float) for c in ("low", "high"))
            if len(ids) >= k:  # the k-th best in the sample is a bound that the answer can't fall below
                scores = anchors.astype(exact) @ known.T
                scores = np.where(_matches(scores, own, ids, labels, other_label), scores, -np.inf)
                low = np.maximum(low, np.partition(scores, -k, 1)[:, -k])
            open_ = tree.leaves(anchors, low, high)
            lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(open_.sum(1))).astype(np.int32), np.nonzero(open_)[1].astype(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "leaves"])

    routed = checkpointed(searches.mapInArrow(route, f"{_SEARCH}, leaves array<long>").withColumn("leaf", F.explode("leaves")).drop("leaves"))
    rows = {r[0]: r[1] for r in leaves.groupBy("leaf").count().collect()}
    asks = {r[0]: r[1] for r in routed.groupBy("leaf").count().collect()}
    blocks = lambda counts: F.element_at(F.lit([max(1, -(-counts.get(leaf, 0) // BLOCK_ROWS)) for leaf in range(SPLITS**2)]), F.col("leaf").cast("int") + 1)
    everywhere = lambda many: F.explode(F.sequence(F.lit(0), many - 1))
    asked = routed.withColumn("q", F.pmod(F.xxhash64("id", "positive_id"), blocks(asks)).cast("int")).withColumn("c", everywhere(blocks(rows)))
    given = leaves.withColumn("c", F.pmod(F.xxhash64("id"), blocks(rows)).cast("int")).withColumn("q", everywhere(blocks(asks)))

    def search(asked: pa.Table, given: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 4]
        if len(asked) and len(given):
            ids, labels, vectors = given["id"].to_numpy(), given["label"].to_numpy(), _matrix(given["vector"], width).astype(exact)
            for own in (asked.slice(at, SCORED) for at in range(0, len(asked), SCORED)):
                scores = _matrix(own["vector"], width).astype(exact) @ vectors.T
                fits = _matches(scores, own, ids, labels, other_label)
                anchor, positive = own["id"].to_numpy(), own["positive_id"].to_numpy()
                for row in np.flatnonzero(fits.any(1)):
                    some = np.flatnonzero(fits[row])
                    if len(some) > k:  # all that tie with the k-th best stay for now
                        some = some[scores[row, some] >= np.partition(scores[row, some], -k)[-k]]
                    some = some[np.lexsort((ids[some], -scores[row, some]))[:k]]
                    found.append((np.full(len(some), anchor[row]), np.full(len(some), positive[row]), ids[some], scores[row, some].astype(np.int64)))
        return pa.table([np.concatenate([part[i] for part in found]) for i in range(4)], ["id", "positive_id", "found", "score"])

    met = asked.groupBy("leaf", "q", "c").cogroup(given.groupBy("leaf", "q", "c")).applyInArrow(search, "id long, positive_id long, found long, score long")
    rank = F.row_number().over(Window.partitionBy("id", "positive_id").orderBy(F.desc("score"), "found"))
    return met.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    window: tuple[int, int] = (80, 100),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """For each anchor and each of its ``positives``, the best-scoring vectors of other labels within a score window.

    The score is the inner product. Positives are the anchor's best matches of its own label. Negatives score between
    ``window[0]`` and ``window[1]`` percent of the positive's score, which leaves out those so close that their label may be
    wrong. Returns ``anchor_id``, ``positive_id``, ``rank`` (int, from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``; ties go to smaller ids, and there are fewer rows where fewer vectors fit.

    ``vectors`` holds arrays of whole numbers (long), ids of type long and labels of any type. Rows whose id, label or
    vector is null, or whose vector holds a null, take no part. Of rows that share an id, the largest vector counts.
    A shorter vector counts as filled up with zeros. Scores are exact below 2**63. Other columns are ignored.
    """
    usable = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & ~F.exists(vector_col, lambda x: x.isNull())
    row = F.struct(F.col(vector_col).alias("vector"), F.xxhash64(label_col).alias("label"), is_anchor.alias("anchor"))
    rows = checkpointed(vectors.where(usable).select(F.col(id_col).alias("id"), row.alias("row")).groupBy("id").agg(F.max("row").alias("row")).select("id", "row.*"))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    width, longest = rows.agg(F.max(F.size("vector")), F.max(square)).first()
    width = width or 0
    sample = rows.orderBy(F.xxhash64("id")).limit(SAMPLE).select("id", "label", "vector").toArrow()
    tree = HyperplaneTree(_matrix(sample["vector"], width), longest or 0.0)
    _ranges(rows, tree, width)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = np.zeros(batch.num_rows, np.int64)
            for node, some, _, goes in tree.descend(_matrix(batch.column("vector"), width)):
                if node:
                    leaf[some] = (node - 1) * SPLITS + goes
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], ["id", "label", "vector", "leaf"])

    leaves = checkpointed(rows.select("id", "label", "vector").mapInArrow(settle, f"{_ROW}, leaf long"))
    bounds = [F.lit(x).cast("long").alias(c) for c, x in (("positive_id", 0), ("low", -(2**62)), ("high", 2**62))]
    anchors = rows.where("anchor").select("id", "label", "vector")
    near = checkpointed(_best(anchors.select("*", *bounds), leaves, tree, sample, width, positives, False).select("id", F.col("found").alias("positive_id"), F.col("score").alias("positive_score")))

    # Whole-number division that rounds up for the lower end and down for the upper one, also below zero.
    low, high = (F.col("positive_score") * percent for percent in window)
    hundred = F.lit(100)
    low, high = (F.call_function("div", x, hundred) for x in (low + F.pmod(-low, hundred), high - F.pmod(high, hundred)))
    windows = anchors.join(near, "id").select("id", "label", "vector", "positive_id", low.alias("low"), high.alias("high")).where("low <= high")
    far = _best(windows, leaves, tree, sample, width, negatives, True)
    return far.join(near, ["id", "positive_id"]).select(
        F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
