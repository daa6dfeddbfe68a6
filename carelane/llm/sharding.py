"""Even shards of records by sampled splitters.

A size-weighted sample of the keys gives quantile boundaries, which cut the key range into many more ranges
than there are shards. Ranges that turn out overfull, such as one key with a third of all rows, are divided
again by a hash of the record's id. Whole ranges then go to shards in key order, so records with equal keys
stay together unless they overfill a range.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelane.settings import checkpointed

#: Ranges per shard, at least; a shard's size differs from the mean by about a range.
RANGES_PER_SHARD = 128
#: Rows of a range, about, at most: more rows make more ranges.
RANGE_ROWS = 1_000_000
#: Sampled keys per range.
SAMPLE_PER_RANGE = 16


def splitters(records: DataFrame, ranges: int, total: int, key: str = "key", size: str = "size") -> np.ndarray:
    """At most ``2 * ranges`` ascending boundaries that cut a long ``key`` into ranges of about equal ``size``.

    A record is drawn with a chance in proportion to its size, about ``ranges * SAMPLE_PER_RANGE`` in all. A
    key that fills a range by itself gets boundaries on both sides.
    """
    step = max(total / (ranges * SAMPLE_PER_RANGE), 1)
    unit = F.pmod(F.xxhash64(key, size, F.monotonically_increasing_id()), F.lit(2**31)) / 2**31
    drawn = records.where(unit * step < F.col(size)).select(key, F.greatest(F.col(size), F.lit(step)).alias("weight"))
    drawn = drawn.groupBy(key).agg(F.sum("weight").alias("weight")).toPandas().sort_values(key)
    keys, weight = drawn[key].to_numpy(), drawn["weight"].to_numpy(float)
    share = weight.sum() / ranges
    ends = np.cumsum(weight)
    cuts = keys[np.flatnonzero(np.diff(np.floor(ends / share), prepend=0))] if len(keys) else keys
    large = keys[weight >= share]
    return np.unique(np.concatenate([cuts, large, large + 1]))


def shard_by_size(records: DataFrame, shards: int, id_col: str = "id", key: str = "key", size: str = "size") -> DataFrame:
    """Add ``shard`` (from 0, sizes near equal) and ``slot`` (place in the shard, gapless from 0).

    ``key`` is a long whose order the shards follow and ``size`` a positive long; neither is null. Rows
    that are equal in everything get different slots. An empty table gives an empty result. Other columns stay as they
    are, but ``shard`` and ``slot`` are replaced.
    """
    whole = records.drop("shard", "slot")
    records = checkpointed(whole.select(F.struct("*").alias("row"), *[F.col(c).alias(k) for c, k in ((id_col, "id"), (key, "key"), (size, "size"))]))
    id_col, key, size = "id", "key", "size"
    rows, total = records.agg(F.count("*"), F.sum(size)).first()
    total = total or 0
    ranges = shards * max(RANGES_PER_SHARD, rows // (shards * RANGE_ROWS))
    cuts = splitters(records, ranges, total, key, size)
    tie = F.xxhash64(F.col(id_col), F.lit(1))

    def ranged(parts: np.ndarray) -> DataFrame:
        first = np.cumsum(parts) - parts

        @F.arrow_udf("long")
        def piece(keys: pa.Array, ties: pa.Array) -> pa.Array:
            at = np.searchsorted(cuts, keys.to_numpy(zero_copy_only=False), "right")
            unit = ties.to_numpy(zero_copy_only=False).view(np.uint64) / 2.0**64
            return pa.array(first[at] + np.minimum((unit * parts[at]).astype(np.int64), parts[at] - 1))

        return records.withColumn("piece", piece(F.col(key), tie))

    parts = np.ones(len(cuts) + 1, np.int64)
    for row in ranged(parts).groupBy("piece").agg(F.sum(size).alias("size")).collect():
        parts[row.piece] = max(1, round(row["size"] * ranges / total))
    placed = ranged(parts)
    pieces = placed.groupBy("piece").agg(F.sum(size).alias("bytes"), F.count("*").alias("rows")).toPandas().sort_values("piece")
    middle = pieces["bytes"].cumsum() - pieces["bytes"] / 2
    pieces["shard"] = (middle * shards / max(total, 1)).astype(int).clip(0, shards - 1)
    pieces["first"] = pieces.groupby("shard")["rows"].cumsum() - pieces["rows"]
    # As many rows as there are ranges: a few thousand for each shard at most.
    where = F.broadcast(records.sparkSession.createDataFrame(pieces[["piece", "shard", "first"]], "piece long, shard int, first long"))
    within = F.row_number().over(Window.partitionBy("piece").orderBy(key, tie, size)) - 1
    return placed.withColumn("place", within).join(where, "piece").select("row.*", "shard", (F.col("first") + F.col("place")).alias("slot"))
