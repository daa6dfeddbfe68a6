"""Running aggregates over "earlier rows" that stay balanced when one group is huge.

Several jobs need, for each row, a count, sum or maximum over the rows of its group
that come strictly earlier in some order: a patient's prior visits, the latest end
among a provider's earlier visits that day, the rank of a row in a day's list or in
a whole evaluation set. A plain ``Window.partitionBy(group)`` puts every group in one
task, so a patient, provider or day that holds a third of all rows becomes a third
of the job in a single task.

``earlier_rows`` takes *steps*: coarse keys that follow the order, such as the day of a
visit or the whole points of a score. Rows are totalled per (group, step), a window over
these few totals says what lies before each step, and a window inside each (group, step)
adds the rest. Further steps divide a step in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelane.settings import spread

_COMBINE = {"count": F.sum, "sum": F.sum, "max": F.max}


def _before(
    rows: DataFrame, by: list[str], steps: list[str], order: list[str], parts: dict[str, Callable], together: bool = False
) -> DataFrame:
    """``rows`` with ``<part>_before`` for each part, combined over the earlier rows of the group."""
    if steps:
        totals = rows.groupBy(*by, *steps).agg(*[combine(part).alias(part) for part, combine in parts.items()])
        heads = _before(totals, by, steps[:-1], steps[-1:], parts)
        # What lies before a step enters its window as one more row, ahead of the others.
        heads = heads.select(*by, *steps, *[F.col(f"{part}_before").alias(part) for part in parts], F.lit(False).alias("_own"))
        heads = spread(heads, *by, *steps) if together else heads
        # With columns of their own, the rows can share their shuffle with the totals.
        rows = rows.select(*[F.col(c).alias(c) for c in rows.columns], F.lit(True).alias("_own")).unionByName(heads, allowMissingColumns=True)
        order = ["_own", *order]
    window = Window.partitionBy(*by, *steps).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    run = rows.select("*", *[combine(part).over(window).alias(f"{part}_before") for part, combine in parts.items()])
    return run.where("_own").drop("_own") if steps else run


def earlier_rows(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    aggs: Sequence[tuple[str, str, str | None]],
    steps: Sequence[Column],
    together: bool = False,
) -> DataFrame:
    """Add one column per ``(name, kind, column)`` in ``aggs``: the ``kind`` aggregate
    (``count``, ``sum`` or ``max``) over rows of the same ``by`` group strictly earlier
    in ``order`` (ascending; ties must be broken by the order keys for a stable result).
    ``count`` is 0 and ``sum``/``max`` are NULL when there is no earlier row.

    Sorting by ``steps`` and then ``order`` must give the same order as ``order`` alone. Each
    step should have few values within the one before it, and the last should leave few rows.
    Set ``together`` if the rows were spread by the group and its steps: then only totals move.
    """
    names = [f"_step_{i}" for i in range(len(steps))]
    values = [(F.lit(1).cast("bigint") if kind == "count" else F.col(column)).alias(f"_part_{name}") for name, kind, column in aggs]
    rows = df.select("*", *[step.alias(name) for step, name in zip(steps, names, strict=True)], *values)
    run = _before(rows, list(by), names, list(order), {f"_part_{name}": _COMBINE[kind] for name, kind, _ in aggs}, together)
    found = [
        (F.coalesce(F.col(f"_part_{name}_before"), F.lit(0)) if kind == "count" else F.col(f"_part_{name}_before")).alias(name)
        for name, kind, _ in aggs
    ]
    return run.select(*df.columns, *found)


def rank_within(df: DataFrame, by: Sequence[str], order: Sequence[str], steps: Sequence[Column], name: str = "rank") -> DataFrame:
    """1-based position (bigint) of each row within its ``by`` group in ``order`` (ascending, unique keys)."""
    out = earlier_rows(df, by, order, [("_before", "count", None)], steps)
    return out.withColumn(name, F.col("_before") + 1).drop("_before")
