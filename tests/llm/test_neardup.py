import random
import re

from made_up import documents, empty, sentence, texts

from tarmac.llm import graph, neardup


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, size):
    sets = {i: shingles(t, size) for i, t in rows}
    least = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets
             if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while True:
        moved = False
        for a, b in links:
            low = min(least[a], least[b])
            moved |= least[a] != least[b]
            least[a] = least[b] = low
        if not moved:
            return {i: (len(sets[i]), least[i], least[i] == i) for i in sets}


def found(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in df.collect()}


def test_matches_brute_force(spark):
    expected = brute_force(list(enumerate(texts())), 4)
    assert found(neardup.near_duplicates(documents(spark), words=4)) == expected
    assert sum(not kept for _, _, kept in expected.values()) >= 15


def test_large_family_of_near_copies(spark, monkeypatch):
    monkeypatch.setattr(neardup, "NODE", 4)
    monkeypatch.setattr(neardup, "BLOCK", 20)
    rng = random.Random(9)
    base = sentence(rng, 150).split()
    rows = []
    for i in range(250):
        words = base[:]
        for _ in range(rng.randrange(9)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    table = spark.createDataFrame(rows[::-1], "doc_id bigint, text string")
    assert found(neardup.near_duplicates(table, words=4)) == brute_force(rows, 4)


def test_null_ids_repeated_ids_and_no_rows(spark):
    table = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, None)], "doc_id bigint, text string")
    rows = [tuple(r) for r in neardup.near_duplicates(table).orderBy("doc_id").collect()]
    assert [r[3] for r in rows] == [True] * 4 and len(rows) == 4
    assert neardup.near_duplicates(empty(spark)).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (139, 200)]
    random.Random(2).shuffle(chain)
    got = {r["node"]: r["component"] for r in graph.components(spark.createDataFrame(chain, "a bigint, b bigint")).collect()}
    assert got == {i: 1 for i in range(1, 61)} | {i: 100 for i in (*range(100, 140), 200)}
