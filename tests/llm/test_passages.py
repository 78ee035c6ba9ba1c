import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from made_up import documents, empty, texts

from tarmac.llm import passages
from tarmac.llm.arrays import packed_text


def brute_force(rows):
    first = {}
    for i, text in rows:
        for s in range(len(text) - 49):
            first[text[s:s + 50]] = min(i, first.get(text[s:s + 50], i))
    out = {}
    for i, text in rows:
        gone = [False] * len(text)
        for s in range(len(text) - 49):
            if first[text[s:s + 50]] < i:
                gone[s:s + 50] = [True] * 50
        spans = sum(g and not (j and gone[j - 1]) for j, g in enumerate(gone))
        out[i] = (len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g))
    return out


def test_matches_brute_force(spark):
    rows = passages.remove_repeats(documents(spark)).collect()
    expected = brute_force([(i, (t or "").encode()) for i, t in enumerate(texts())])
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in rows} == expected
    assert sum(r["n_removed"] for r in rows) > 10_000
    assert {"lang", "source", "score"} <= rows[0].asDict().keys()


@pytest.mark.parametrize("block", [60, 1000, passages.BLOCK])
def test_phrases_hold_every_window_once(monkeypatch, block):
    monkeypatch.setattr(passages, "BLOCK", block)
    held = [np.frombuffer((t or "").encode(), np.uint8) for t in texts()]
    ends = np.cumsum([len(t) for t in held])
    data = np.concatenate(held)
    starts, counts, _, _ = passages.parse(data, ends, 0, len(data))
    found = np.concatenate([np.arange(s, s + n) for s, n in zip(starts, counts)])
    whole = np.concatenate([np.arange(e - len(t), e - 49) for e, t in zip(ends, held)])
    assert found.tolist() == whole.tolist() and counts.max() <= passages.NEIGHBOURS


def test_text_output_has_no_broken_characters(spark):
    shared = "übergroße Flüsse fließen früh, später müde und träge ins Öde"
    rows = spark.createDataFrame([(1, shared), (2, "é" + shared + "é"), (None, shared), (None, "x" * 80)], "doc_id int, text string")
    found = [r["kept"] for r in passages.remove_repeats(rows, as_text=True).orderBy("doc_id", "n_bytes").collect()]
    assert found == ["", "x" * 80, shared, "éé"]


def test_memory_for_a_batch_of_texts_is_bounded():
    # Made-up texts of 2,000 random letters; every other one repeats the one before.
    letters = np.random.default_rng(3).integers(97, 123, (6000, 2000), dtype=np.uint8)
    letters[1::2] = letters[::2]
    ids, held = pa.array(np.arange(len(letters))), pa.array([row.tobytes().decode() for row in letters])
    batch = pa.RecordBatch.from_arrays([ids, pa.array(np.zeros(len(letters), np.int64)), held], names=["id", "print", "text"])
    packed = packed_text.func(held)
    runs = pa.array([[]] * len(letters), pa.list_(pa.struct([("start", pa.int64()), ("count", pa.int32())])))
    texts = pa.RecordBatch.from_arrays([ids, packed, runs], names=["id", "__text", "__runs"])
    for step, rows, most in ((passages._phrases(8), batch, 4 * letters.nbytes), (passages._cut(["id"], True, 0), texts, letters.nbytes)):
        tracemalloc.start()
        found = sum(part.num_rows for part in step(iter([rows])))
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        print(found, peak / letters.nbytes)
        assert found and peak < most


def test_no_rows(spark):
    assert passages.remove_repeats(empty(spark)).count() == 0


def test_runs_under_the_least_number_of_words_stay(spark):
    words = [f"word{i:03}" for i in range(200)]
    long, short, chinese = " ".join(words[:50]), " ".join(words[100:149]), "".join(chr(0x4E00 + 7 * i) for i in range(60))
    rows = [(1, f"{long} . {short} . {chinese}"), (2, f"( {long} )"), (3, f"( {short} )"), (4, f"( {chinese} )"), (5, long), (6, short)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r["doc_id"]: r["kept"] for r in passages.remove_repeats(docs, as_text=True, min_words=50).collect()}
    assert [found[i].replace(" ", "") for i in (2, 4, 5)] == ["()", "()", ""]
    assert all(found[i] == text for i, text in rows if i in (1, 3, 6))


def test_memory_for_phrases_of_one_trigger_is_bounded():
    # Made-up phrases of 43 windows around one trigger; every other one repeats the one before.
    rng = np.random.default_rng(1)
    phrases = rng.integers(97, 123, (60_000, passages.WIDTH), dtype=np.uint8)
    phrases[1::2] = phrases[::2]
    phrases[1::2, 85:] = 65
    phrases[:, 42:50] = 32
    phrases[:, 92:] = 0
    places = np.zeros(len(phrases), passages._PLACE)
    places["id"], places["count"], places["trigger"] = np.arange(len(phrases)), 43, 42
    tracemalloc.start()
    runs = passages.repeated_windows(phrases, places)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert runs["id"].tolist() == list(range(1, len(phrases), 2)) and set(runs["count"]) == {36}
    assert peak < 20 * phrases.nbytes
