import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from made_up import documents, empty, texts
from pyspark.sql import functions as F

from tarmac.llm import scoring
from tarmac.sources.tables import read_table


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def marked(docs):
    return docs.select(F.col("doc_id").alias("id"), (F.col("doc_id") % 4 == 0).alias("mark"), "text")


def test_counts_and_base_score(spark):
    docs = marked(documents(spark))
    found = {r["id"]: r for r in scoring.score(docs, *scoring.fit(docs.where("not mark"))).collect()}
    seen = Counter(w for i, t in enumerate(texts()) if i % 4 for w in tokens(t))
    total = sum(seen.values())
    assert len(found) == len(texts())
    for i, text in enumerate(texts()):
        own, r = tokens(text), found[i]
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(seen[w] > 0 for w in own), total)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9)
        assert -math.inf < r["score"] < 0


def test_probabilities_in_a_restaurant_add_up_to_one(spark):
    model, totals = scoring.fit(documents(spark))
    restaurants = [scoring._unpack(r["data"], "totals") for r in totals.restaurants.collect()]
    contexts, customers, *tables = [np.concatenate(x) for x in zip(*restaurants)]
    order = np.argsort(contexts)
    found = {}
    for row in model.collect():
        found.setdefault(row["bucket"], {})[row["kind"]] = scoring._unpack(row["data"], row["kind"])
    whole, endings = np.zeros(len(contexts)), (contexts >> scoring._ENDING).astype(int)
    # Words never seen, then every word: as a seen pair or through its parents.
    above = [totals.ending(s, endings, totals.unseen(s)) for s in range(scoring.SAMPLES)]
    for rows in found.values():
        words, sizes, at, chance = rows["chances"]
        _, groups, ending, _, *held = rows["endings"]
        seen = np.zeros((len(words), len(contexts)), bool)
        place = order[np.searchsorted(contexts, at, sorter=order)]
        seen[np.repeat(np.arange(len(words)), sizes), place] = True
        whole += np.bincount(place, 10.0 ** chance, len(contexts))
        for s in range(scoring.SAMPLES):
            own = np.zeros((2, len(words), scoring.ENDINGS), np.int32)
            own[:, np.repeat(np.arange(len(words)), groups), ending] = held[2 * s:2 * s + 2]
            root = totals.root(s, own[1].sum(axis=1))[:, None]
            above[s] = above[s] + (totals.ending(s, endings, root, *own[:, :, endings]) * ~seen).sum(axis=0)
    for s in range(scoring.SAMPLES):
        whole += (scoring.STRENGTH + totals.discounts[0] * tables[s]) * above[s] / scoring.SAMPLES / (scoring.STRENGTH + customers)
    assert len(contexts) > 500 and np.allclose(whole, 1, atol=1e-5)


def test_the_whole_previous_word_counts(spark):
    # Both previous words end in the same two bytes.
    rows = [(i, False, "winter morning" if i % 2 else "letter evening") for i in range(200)]
    docs = spark.createDataFrame(rows, "id bigint, mark boolean, text string")
    asked = spark.createDataFrame([(0, False, "winter morning"), (1, False, "winter evening")], docs.schema)
    found = {r["id"]: r["score"] for r in scoring.score(asked, *scoring.fit(docs)).collect()}
    assert found[0] > found[1] + 1


def test_held_out_texts_score_better_than_single_words(spark, sf01):
    found = scoring.score_documents(spark, sf01).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert found[0] > 0.97 * found[1]
    assert read_table(spark, sf01, "documents").count() == scoring.score_documents(spark, sf01).count()


def test_frequent_words_are_spread_without_a_change(spark, monkeypatch):
    docs = marked(documents(spark))
    model = scoring.fit(docs)
    plain = {r["id"]: r["score"] for r in scoring.score(docs, *model).collect()}
    monkeypatch.setattr(scoring, "_frequent", lambda *_: {})
    for r in scoring.score(docs, *model).collect():
        assert math.isclose(r["score"], plain[r["id"]], rel_tol=1e-12)


def test_seating_stays_between_one_and_all():
    counts = np.array([1, 2, 40, 100_000])
    rng = np.random.default_rng(0)
    assert scoring._seat(rng, counts, np.full(4, 1e12), 0.5).tolist() == counts.tolist()
    assert scoring._seat(rng, counts, np.full(4, 1e-12), 0.5).tolist() == [1, 1, 1, 1]


def test_nothing_to_learn_from_or_to_score(spark):
    none = marked(empty(spark))
    model = scoring.fit(none)
    assert {r["score"] for r in scoring.score(marked(documents(spark)), *model).collect()} == {0.0}
    assert scoring.score(none, *model).count() == 0


def test_rows_sent_on_do_not_multiply_with_chunks(spark):
    _, totals = scoring.fit(marked(empty(spark)))
    rng = np.random.default_rng(3)
    # Made-up words and contexts, none of them seen before.
    words = [scoring._row(0, chunk, "words", scoring._pack(np.unique(rng.integers(1, 1 << 60, 500)).astype("u8"), np.ones(500, "u4"),
                                                           rng.integers(1, 1 << 48, 500).astype("u8"), np.zeros(500, "u2")))
             for chunk in range(40)]
    kinds = scoring._score(totals)(pa.Table.from_batches(words))["kind"].to_pylist()
    assert Counter(kinds) == {"sums": 40, "unseen": totals.parts}


def test_words_are_sent_for_half_of_the_documents_at_a_time(spark):
    docs = marked(documents(spark))
    files = scoring.score(docs, *scoring.fit(docs)).inputFiles()
    sizes = []
    for folder in {f.rpartition("/")[0] for f in files if "language-model-scores" in f}:
        rows = spark.read.parquet(folder).where("kind = 'rows'").collect()
        sizes.append(sum(len(scoring._unpack(r["data"], "rows")[0]) for r in rows))
    assert sum(sizes) == len(texts()) and max(sizes) < 0.7 * sum(sizes)
