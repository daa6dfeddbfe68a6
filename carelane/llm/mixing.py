"""Mix sources of documents to target weights, exact to the word.

Documents get hash-random keys, are ordered by them within their source, and distributed prefix sums of
their word counts show where each source's budget ends. Keys are cut into slices: slice totals are summed
first and single documents only within a slice, so no task sees a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelane.settings import checkpointed

#: Slices of a source: 2 to the power of the key's leading bits that name one.
SLICE_BITS = 12


def word_count(text: Column | str) -> Column:
    """Number of words (runs without ASCII white space); a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...], name: str = "source") -> DataFrame:
    """Give sources the weights in turn, by code point order of their names, a null name last."""
    place = F.row_number().over(Window.orderBy(F.col(name).asc_nulls_last())) - 1
    turn = F.pmod(place, F.lit(len(weights))) + 1
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))


def targets(sources: DataFrame, total_share: float, most_epochs: float) -> DataFrame:
    """Add ``target``: each source's share by ``weight`` of ``total_share`` times all sizes.

    A target stops at ``most_epochs`` times its source's ``size``; what is above is shared again by weight
    among the others. ``sources`` has one row per source, so its windows are small.
    """
    most = F.col("size") * F.lit(float(most_epochs))
    rising = Window.orderBy(most / F.col("weight"), "source")
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    onward = rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum("size").over(everything) * F.lit(float(total_share))
    full_before = F.coalesce(F.sum(most).over(before), F.lit(0.0))
    full = full_before + most / F.col("weight") * F.sum("weight").over(onward) <= total
    marked = sources.withColumns({"full": full, "most": most, "total": total})
    left = F.col("total") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(everything)
    weights = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("most")).otherwise(F.least(F.col("most"), left * F.col("weight") / weights))
    return marked.withColumn("target", target).drop("full", "most", "total")


def mix(
    docs: DataFrame,
    weights: tuple[float, ...],
    total_share: float = 1.0,
    most_epochs: float = 1.0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    seed: int = 17,
) -> DataFrame:
    """How many words of each document a mix takes.

    Returns one row per document: ``id_col``, ``size`` (words), ``source_size``, ``target`` (of its source)
    and ``taken``. A source is repeated whole as often as its target allows; the rest of the budget goes to
    its documents in hash-random order, the last of them in part. So the words taken from a source equal its
    target, rounded. The order depends on ids and ``seed`` only, so reruns agree.

    A null source is a source of its own. Null and blank texts have no words and give none. Rows that share
    an id are separate documents. An empty table gives an empty result.
    """
    source = F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit(""))
    sized = checkpointed(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            source.alias("group"),
            word_count(text_col).alias("size"),
            F.xxhash64(F.lit(seed), F.col(id_col)).alias("key"),
        ).withColumn("slice", F.shiftright("key", 64 - SLICE_BITS))
    )
    slices = sized.groupBy("group", "source", "slice").agg(F.sum("size").alias("size"))
    earlier = Window.partitionBy("group").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select("group", "slice", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    sources = cycled_weights(slices.groupBy("group", "source").agg(F.sum("size").alias("size")), weights)
    budget = F.round("target").cast("long")
    whole = F.when(F.col("size") > 0, F.floor(budget / F.col("size"))).otherwise(0) * F.col("size")
    budgets = targets(sources, total_share, most_epochs).select(
        "group", F.col("size").alias("source_size"), "target", whole.alias("whole"), (budget - whole).alias("rest")
    )
    within = Window.partitionBy("group", "slice").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("start") + F.coalesce(F.sum("size").over(within), F.lit(0))
    placed = sized.join(starts, ["group", "slice"]).withColumn("before", before).join(budgets, "group")
    repeats = F.when(F.col("source_size") > 0, F.col("whole") / F.col("source_size")).otherwise(0).cast("long")
    taken = repeats * F.col("size") + F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("before")))
    return placed.select(F.col("id").alias(id_col), "size", "source_size", "target", taken.alias("taken"))
