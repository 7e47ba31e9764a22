"""Numbering and previous-row lookups on split groups equal plain windows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tripstack.operators.ranking import sequence_within, with_previous


def _data(spark):
    rnd = random.Random(3)
    # One hot group holding most rows, many small ones, ties in time broken by id.
    rows = [(("hot" if rnd.random() < 0.6 else f"g{rnd.randrange(30)}"), rnd.randrange(500), i) for i in range(4000)]
    return spark.createDataFrame(rows, "g string, t int, id int")


def test_sequence_matches_row_number(spark):
    df = _data(spark)
    got = sequence_within(df, "g", ["t", "id"], parts=7).select("id", "seq")
    want = df.select("id", F.row_number().over(Window.partitionBy("g").orderBy("t", "id")).alias("seq"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_sequence_needs_one_shuffle_of_the_rows(spark):
    plan = sequence_within(_data(spark), "g", ["t", "id"], parts=7)._jdf.queryExecution().executedPlan().toString()
    rows = plan.split("BroadcastExchange")[0]  # the other side has a row for each slice of a group
    assert "BroadcastHashJoin" in rows and "Exchange hashpartitioning" not in rows and "Window" not in rows


def test_previous_matches_lag(spark):
    df = _data(spark)
    got = with_previous(df, "g", ["t", "id"], ["id", "t"], parts=7).select("id", "prev_id", "prev_t")
    w = Window.partitionBy("g").orderBy("t", "id")
    want = df.select("id", F.lag("id").over(w).alias("prev_id"), F.lag("t").over(w).alias("prev_t"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
