"""Building blocks: layout, joins with and without broadcast, array sums,
keys and random draws."""

import numpy as np
from pyspark.sql import functions as F

from tarmac.functions.fields import compound_key
from tarmac.functions.random import random_columns
from tarmac.operators import aggregates as agg
from tarmac.operators.joins import attach_group_count, join_small


def test_join_small_same_rows_with_and_without_broadcast(spark):
    big = spark.range(0, 2_000).select((F.col("id") % 50).alias("k"), "id")
    small = spark.range(0, 40).select(F.col("id").alias("key"), (F.col("id") * 10).alias("v"))
    a = join_small(big, small, [("k", "key")], how="left")
    b = join_small(big, small, [("k", "key")], how="left", max_rows=0)
    assert a.exceptAll(b).count() == 0 and a.count() == 2_000


def test_group_count_matches_window_count_with_null_keys(spark):
    from pyspark.sql import Window

    rows = [("a",), ("a",), (None,), (None,), (None,), ("b",)]
    df = spark.createDataFrame(rows, "k string")
    got = sorted((tuple(r) for r in attach_group_count(df, ["k"], max_rows=0).collect()), key=repr)
    want = sorted((tuple(r) for r in df.select("k", F.count(F.lit(1)).over(
        Window.partitionBy("k")).alias("n")).collect()), key=repr)
    assert got == want


def test_array_sum_and_column_sums(spark):
    df = spark.createDataFrame([("x", [1, 2, 3]), ("x", [4, 5, 6]), ("y", [0, 0, 1])],
                               "k string, a array<int>")
    got = {r.k: list(r.sums) for r in agg.array_sum(df, ["k"], "a", 3).collect()}
    assert got == {"x": [5, 7, 9], "y": [0, 0, 1]}
    total = agg.array_sum(df, [], "a", 3).first().sums
    assert list(total) == [5, 7, 10]


def test_compound_key_is_a_label(spark):
    df = spark.createDataFrame([("EA", 11, "ATL", "DEN")], "c string, m int, o string, d string")
    assert df.select(compound_key("c", "m", "o", "d").alias("k")).first().k == "EA-11-ATL-DEN"


def test_normal_columns_have_standard_moments(spark):
    df = random_columns(spark.range(0, 200_000), seed=9, identity=["id"], names=["z"], kind="normal")
    m = df.agg(F.avg("z").alias("m"), F.stddev_pop("z").alias("s"),
               F.avg(F.pow("z", 4)).alias("k")).first()
    assert abs(m.m) < 0.01 and abs(m.s - 1) < 0.01 and abs(m.k - 3) < 0.1


def test_predicate_rate_overall(spark):
    df = spark.range(0, 100).select((F.col("id") % 4).alias("v"))
    row = agg.predicate_rate(df, F.col("v") == 0).first()
    assert (row.n, row.n_hit, row.share) == (100, 25, 0.25)
    assert np.isclose(row.share, 0.25)
