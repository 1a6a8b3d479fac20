"""Ranks and tiles must equal Spark's window functions, hot keys included."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window, functions as F

from clientele.operators.cuts import cut_rows, tile_scores


def _rows(n, seed=7):
    rng = random.Random(seed)
    # One key holds about a third of the rows, as a guest-checkout account would.
    return [("hot" if rng.random() < 0.33 else f"k{rng.randrange(50)}", rng.randrange(20), i) for i in range(n)]


def test_tiles_match_ntile_for_many_sizes(spark):
    for n in [1, 2, 3, 4, 5, 6, 7, 11, 99, 203]:
        df = spark.createDataFrame([(i % 4, str(i)) for i in range(n)], "v int, id string")
        expected = df.withColumn("t", F.ntile(5).over(Window.orderBy("v", "id")))
        assert sorted(tile_scores(df, {"v": "t"}, "id").collect()) == sorted(expected.collect()), n


@pytest.mark.parametrize("by", [None, "g"])
def test_tiles_match_ntile_on_ties_and_groups(spark, by):
    rng = random.Random(3)
    # Half of the values are tied, and keys have any characters and lengths.
    keys = {"".join(rng.choices("aàz漢0~", k=rng.randrange(6))) for _ in range(6000)}
    rows = [(rng.choice("aab"), rng.choice([0, 0, None, -5, rng.randrange(900)]), Decimal(rng.choice([1, 2, 2, 3, -700, 123456])) / 100, k) for k in keys]
    df = spark.createDataFrame(rows, "g string, v int, w decimal(12,2), k string").repartition(5).cache()
    groups = Window.partitionBy(*([by] if by else []))
    expected = df.withColumns({"tv": F.ntile(5).over(groups.orderBy("v", "k")), "tw": F.ntile(5).over(groups.orderBy("w", "k"))})
    ours = tile_scores(df, {"v": "tv", "w": "tw"}, "k", by=by)
    assert ours.columns == expected.columns
    assert {r["k"]: r for r in ours.collect()} == {r["k"]: r for r in expected.collect()}


def test_no_rows(spark):
    df = spark.createDataFrame([], "v int, id string")
    assert tile_scores(df, {"v": "t"}, "id").count() == 0
    assert cut_rows(df, ["v"], "id", lambda n: [n]) == {}


def test_tiles_need_no_sort(spark):
    df = spark.createDataFrame(_rows(200), "k string, v int, id int").withColumn("id", F.col("id").cast("string"))
    plan = tile_scores(df, {"v": "t"}, "id")._jdf.queryExecution().toString()
    assert "SinglePartition" not in plan and "Sort" not in plan and "rangepartitioning" not in plan
