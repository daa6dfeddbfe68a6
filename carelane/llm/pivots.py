"""Exact top-k search by inner product with a table of distances to pivots.

Candidates get an extra coordinate that makes all of them equally long, and queries get a 0 there, after
which the largest inner product is the smallest distance. Distances from every vector to many pivots are
computed once. All distances of a vector together say where it lies in the space that the pivots span, and how
far outside; two vectors are at least as far apart as if they lay on the same side of that space. No single
pivot gives a higher lower bound than this. It is an upper bound on the score, so candidates are scored in
its order until the k-th best score beats every bound that is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelane.settings import checkpointed

#: Pivots for each dimension of the vectors. More give closer bounds, which cost more to compute.
PIVOTS_PER_DIMENSION = 0.75
#: Queries and candidates that meet in one task.
BLOCK_ROWS = 4096
#: Queries whose bounds a task holds at once.
QUERY_ROWS = 256
#: Share of the largest squared distance that covers rounding.
ROUNDING = 1e-9


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of equal width; what a shorter vector lacks is 0."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


class PivotTable:
    """Pivots, and what the distances to them say about a vector."""

    def __init__(self, pivots: np.ndarray, longest: float) -> None:
        self.longest = longest
        self.pivots = np.column_stack([pivots, self._lift(pivots)])
        apart = self.pivots - self.pivots[:1]
        self.first_apart = (apart**2).sum(1)
        left, sizes, _ = np.linalg.svd(apart, full_matrices=False)
        use = sizes > 1e-4 * sizes.max(initial=0.0)
        self.to_place = left[:, use] / sizes[use]

    def _lift(self, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.longest - (vectors.astype(float) ** 2).sum(1), 0))

    def distances(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """Squared distances of each vector to all pivots."""
        lifted = np.column_stack([vectors, np.zeros(len(vectors)) if queries else self._lift(vectors)])
        square = (lifted**2).sum(1)[:, None] + (self.pivots**2).sum(1)
        return np.maximum(square - 2 * lifted @ self.pivots.T, 0)

    def places(self, distances: np.ndarray) -> np.ndarray:
        """Each vector's place among the pivots, seen from the first, then its distance from their space."""
        first = distances[:, :1]
        inside = (first + self.first_apart - distances) / 2 @ self.to_place
        outside = np.maximum(first[:, 0] - (inside**2).sum(1), 0)
        return np.column_stack([inside, np.sqrt(outside + ROUNDING / 100 * self.longest)])

    def bounds(self, queries: np.ndarray, first: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The highest score that each candidate (column) can have for each query (row).

        Candidates are known by their squared distances from the first pivot and their places.
        """
        near = self.distances(queries, queries=True)
        square = (queries.astype(float) ** 2).sum(1) + self.longest  # distance ** 2 = this - 2 * score
        known = (square - near[:, 0])[:, None] - first
        return known / 2 + self.places(near) @ places.T + ROUNDING * square[:, None] + 0.5


def _best(query: np.ndarray, own: int, ids: np.ndarray, vectors: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best candidates of one query, taken by descending ``bounds`` on their scores."""
    order, done, step = np.argsort(-bounds), 0, 16 * k
    best = np.zeros((0, 2), np.int64)
    while done < len(order):
        some = order[done : done + step]
        some = some[ids[some] != own]
        best = np.concatenate([best, np.stack([vectors[some] @ query, ids[some]], 1)])
        best = best[np.lexsort((best[:, 1], -best[:, 0]))][:k]
        done, step = done + step, 2 * step
        # An equal bound may still hide an equal score with a smaller id.
        if done < len(order) and len(best) == k and best[-1, 0] > bounds[order[done]]:
            break
    return best[:, 1], best[:, 0]


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, exactly; ties go to smaller ids.

    ``vectors`` holds arrays of whole numbers (long), and ``is_query`` says which rows are queries; all rows
    are candidates, but none answers a query with its own id. Returns ``query_id``, ``rank`` (int, from 1),
    the candidate's id and ``score`` (long), fewer than ``k`` rows if there are fewer candidates.

    Rows whose id or vector is null, or whose vector holds a null, take no part. Of rows that share an id,
    the largest vector counts. A shorter vector counts as filled up with zeros. Scores are exact below 2**63.
    """
    usable = F.col(vector_col).isNotNull() & F.col(id_col).isNotNull() & ~F.exists(vector_col, lambda x: x.isNull())
    rows = vectors.where(usable).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), is_query.alias("query"))
    rows = checkpointed(rows.groupBy("id").agg(F.max("vector").alias("vector"), F.max("query").alias("query")))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    count, queries, width, longest = rows.agg(F.count("*"), F.count_if("query"), F.max(F.size("vector")), F.max(square)).first()
    width, longest = width or 0, longest or 0.0
    chosen = rows.orderBy(F.xxhash64("id")).limit(1 + int(PIVOTS_PER_DIMENSION * width)).select("vector").toArrow()["vector"].combine_chunks()
    pivots = PivotTable(_matrix(chosen, width), longest) if count else None

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pivots.distances(_matrix(batch.column("vector"), width))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(table), pa.list_(pa.float64()))], ["id", "vector", "distances"])

    measured = rows.select("id", "vector").mapInArrow(measure, "id long, vector array<long>, distances array<double>")
    across, down = max(1, -(-queries // BLOCK_ROWS)), max(1, -(-count // BLOCK_ROWS))
    # Both sides must number their blocks in the same type, or equal blocks are sent to different tasks.
    block = lambda many: F.pmod(F.xxhash64("id"), F.lit(many)).cast("int")
    asked = rows.where("query").select("id", "vector", block(across).alias("q"), F.explode(F.sequence(F.lit(0), F.lit(down - 1))).alias("c"))
    given = measured.select("id", "vector", "distances", block(down).alias("c"), F.explode(F.sequence(F.lit(0), F.lit(across - 1))).alias("q"))

    def search(asked: pa.Table, given: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(given):
            wanted, held = (_matrix(t["vector"].combine_chunks(), width) for t in (asked, given))
            far = np.stack(given["distances"].to_numpy())
            places = pivots.places(far)
            ids, own = given["id"].to_numpy(), asked["id"].to_numpy()
            for first in range(0, len(wanted), QUERY_ROWS):
                some = wanted[first : first + QUERY_ROWS]
                bounds = pivots.bounds(some, far[:, 0], places)
                for row, query in enumerate(some, first):
                    best, scores = _best(query, own[row], ids, held, bounds[row - first], k)
                    found.append((np.full(len(best), own[row]), best, scores))
        columns = [np.concatenate([x[i] for x in found]) if found else np.zeros(0, np.int64) for i in range(3)]
        return pa.table(columns, ["query_id", "id", "score"])

    met = asked.groupBy("q", "c").cogroup(given.groupBy("q", "c")).applyInArrow(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
