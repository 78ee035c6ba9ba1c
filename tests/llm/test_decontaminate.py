import re

from made_up import documents, empty, texts

from tarmac.llm import decontaminate


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_matches_exact_containment(spark):
    held = texts()
    long_text = held[54]
    items = [(i, t) for i, t in enumerate([held[0], held[1].upper(), held[3][:200], long_text[5000:5400], "one",
                                           held[2] + " " + held[4], held[5] + " q w e r t y", None, "", held[0]])]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    found = {tuple(r) for r in decontaminate.find_items(documents(spark), table).collect()}
    expected = set()
    for i, text in enumerate(held):
        for j, item in items:
            own, shared = shingles(item), shingles(item) & shingles(text)
            if own and 100 * len(shared) >= 80 * len(own):
                expected.add((i, j, len(shared), len(own)))
    assert found == expected and len(found) > 12


def test_items_in_blocks_and_empty_tables(spark, monkeypatch):
    items = documents(spark).selectExpr("doc_id as item_id", "text")
    whole = decontaminate.find_items(documents(spark), items)
    monkeypatch.setattr(decontaminate, "ITEM_BLOCK", 20)
    assert sorted(decontaminate.find_items(documents(spark), items).collect()) == sorted(whole.collect())
    assert decontaminate.find_items(empty(spark), items).count() == 0
    assert decontaminate.find_items(documents(spark), items.limit(0)).count() == 0


def test_short_items_and_texts_without_spaces(spark):
    docs = spark.createDataFrame([
        (1, "some words before The capital of France and many words after"), (2, "the capital city of France is not the item here"),
        (3, "前面的文字。今天天气很好我们去公园玩。后面的文字"), (4, "the capital of"), (5, "France")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "the capital of france"), (2, "今天天气很好我们去公园玩"), (3, "公园"), (4, "capital"), (5, " ")],
                                  "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_items(docs, items).collect()}
    assert found == {(1, 1), (3, 2), (3, 3), (1, 4), (2, 4), (4, 4)}
