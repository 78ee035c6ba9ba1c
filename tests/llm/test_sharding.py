from collections import defaultdict

from made_up import documents, empty, texts

from tarmac.llm import sharding


def size(text):
    return len((text or "").encode()) + 8


def check(rows, shards):
    held = defaultdict(list)
    for r in rows:
        held[r["shard"]].append(r)
    for own in held.values():
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
    totals = [sum(size(r["text"]) for r in held[s]) for s in range(shards)]
    return totals


def test_shards_hold_equal_bytes(spark):
    rows = sharding.shard_by_bytes(documents(spark), 4).collect()
    assert len(rows) == len(texts()) and rows[0].asDict().keys() >= {"lang", "source", "shard", "slot"}
    totals = check(rows, 4)
    assert max(totals) - min(totals) <= 2 * max(size(t) for t in texts())


def test_large_shards_are_cut_into_pieces(spark, monkeypatch):
    monkeypatch.setattr(sharding, "PIECE_BYTES", 3_000)
    docs = documents(spark).where("length(text) < 1000 or text is null")
    docs = docs.unionAll(docs.selectExpr("doc_id + 1000", "'the same text'", "lang", "source", "score"))
    totals = check(sharding.shard_by_bytes(docs, 3).collect(), 3)
    assert max(totals) - min(totals) <= 2_000


def test_null_and_repeated_ids_and_no_rows(spark):
    rows = spark.createDataFrame([(None, "a", 1), (None, "a", 1), (1, None, 2), (1, None, 2)],
                                 "doc_id bigint, text string, shard int")
    assert len(sharding.shard_by_bytes(rows, 3).collect()) == 4
    assert sharding.shard_by_bytes(empty(spark), 3).count() == 0
