import math
import random

from pyspark.sql import functions as F

from tarmac.llm import topk


def brute_force(rows, k):
    whole = {i: [math.floor(8 * x) for x in v] for i, v in rows if v is not None and all(
        x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in whole:
        if q % 5 == 0:
            scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
            out |= {(q, rank, i, float(-s)) for rank, (s, i) in enumerate(scored[:k], 1)}
    return out


def search(spark, rows, k):
    table = spark.createDataFrame(rows, "id bigint, v array<float>").repartition(3).select(
        "id", topk.whole_vector(F.col("v"), 8).alias("vector"))
    return {tuple(r) for r in topk.top_k(table, table.where("id % 5 = 0"), k).collect()}


def test_matches_brute_force_with_ties_copies_and_unusable_vectors(spark, monkeypatch):
    monkeypatch.setattr(topk, "QUERY_BLOCK", 30)
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 1) for _ in range(6)]) for i in range(400)]
    rows += [(i, [1.0, 0.5, 0.25, 0.0, -1.0, 2.0]) for i in range(400, 900)]
    rows += [(901, None), (902, [1.0, None, 1.0]), (905, [float("nan")] * 6), (910, [float("inf")] * 6),
             (915, [2.0, 1.0]), (920, [])]
    assert search(spark, rows, 20) == brute_force(rows, 20)


def test_few_candidates_and_none(spark):
    rows = [(0, [1.0]), (1, [2.0]), (5, [-1.0])]
    assert search(spark, rows, 20) == brute_force(rows, 20)
    assert search(spark, rows[:1], 20) == set()
    assert search(spark, [], 20) == set()
