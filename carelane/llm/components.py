"""Connected components of a large edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelane.settings import checkpointed


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of an edge; a component is named by its smallest node.

    Each pass points every node's neighbours at the smallest of them, first the larger and then the
    smaller ones, until the edges are stars around the smallest nodes; the number of passes grows with
    the logarithm of a component's size. Minima are pre-aggregated before the shuffle, and each pass is
    checkpointed. Loops and edges with a null end are ignored.
    """
    apart = edges.where(F.col(a) != F.col(b))
    stars = checkpointed(apart.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        to_least = [F.struct(F.col(x).alias("u"), F.col("m").alias("v")) for x in ("u", "v")]
        smaller = larger.join(least, "u").select(F.explode(F.array(*to_least)).alias("e"))
        stars = checkpointed(smaller.select("e.u", "e.v").where("u > v").distinct())
        found = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
