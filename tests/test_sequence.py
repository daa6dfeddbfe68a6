"""Running aggregates by steps equal a plain window, also with a hot group."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from carelane.operators.sequence import earlier_rows, rank_within


def _frame(spark):
    # group 0 holds about a third of all rows; order keys tie on t and break on id
    return spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 17).alias("g"),
        (F.col("id") % 50).alias("t"),
        F.col("id"),
        (F.col("id") % 7).cast("double").alias("v"),
    )


def _plain(df):
    w = Window.partitionBy("g").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, -1)
    return df.select(
        "*",
        F.count(F.lit(1)).over(w).alias("n"),
        F.sum("v").over(w).alias("s"),
        F.max("v").over(w).alias("m"),
    )


TENS = "floor(t / 10)"


@pytest.mark.parametrize("steps", [[], [TENS], [TENS, "t", "floor(id / 100)"]])
def test_steps_equal_plain_window(spark, steps):
    df = _frame(spark)
    aggs = [("n", "count", None), ("s", "sum", "v"), ("m", "max", "v")]
    got = earlier_rows(df, ["g"], ["t", "id"], aggs, [F.expr(x) for x in steps])
    want = _plain(df)
    cols = ["g", "t", "id", "v", "n", "s", "m"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())


def test_global_rank_without_group(spark):
    df = _frame(spark)
    got = rank_within(df, [], ["t", "id"], [F.expr(TENS), F.col("t")])
    want = df.select("*", F.row_number().over(Window.orderBy("t", "id")).alias("rank"))
    assert sorted(got.select("id", "rank").collect()) == sorted(want.select("id", "rank").collect())


def test_null_groups_and_orders_count_as_values(spark):
    rows = [(None, None, 1), (None, 5, 2), (None, 15, 3), (1, None, 4), (1, None, 5), (1, 20, 6)]
    df = spark.createDataFrame(rows, "g int, t int, id int")
    got = earlier_rows(df, ["g"], ["t", "id"], [("n", "count", None), ("m", "max", "t")], [F.expr(TENS)])
    assert sorted((r.id, r.n, r.m) for r in got.collect()) == [(1, 0, None), (2, 1, None), (3, 2, 5), (4, 0, None), (5, 1, None), (6, 2, None)]


def test_no_rows(spark):
    got = rank_within(_frame(spark).where("false"), ["g"], ["t", "id"], [F.expr(TENS)])
    assert got.columns == ["g", "t", "id", "v", "rank"] and got.count() == 0
