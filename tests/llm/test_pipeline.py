import corpus_pipeline
from made_up import sentence
import random


def test_stages_keep_clean_documents_and_act_on_the_rest(spark, tmp_path):
    rng = random.Random(4)
    clean = [sentence(rng, 80) for _ in range(30)]
    item, passage = sentence(rng, 30), sentence(rng, 60)
    rows = list(enumerate(clean))
    rows += [(100, clean[3]), (101, clean[4] + " more"), (102, "12345 !!"), (103, None), (104, ""),
             (105, sentence(rng, 40) + " " + item), (106, passage + " " + sentence(rng, 90)),
             (107, sentence(rng, 95) + " " + passage)]
    docs = [(i, t, "en", "s", len(t or ""), 1) for i, t in rows]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept int"
    spark.createDataFrame(docs, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {*range(30), 106, 107}
    assert all(r["exact"] and r["n_tokens"] == len(r["token_ids"]) > 0 for r in found.values())
    assert found[107]["n_tokens"] < 0.75 * found[106]["n_tokens"]


def test_every_stage_takes_an_empty_table(spark, tmp_path):
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_documents_without_language_labels_stay(spark):
    rows = [(1, "plain words", None), (2, "слово", None), (3, "12345 !!", None), (4, None, None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert sorted(corpus_pipeline.identify_language(spark, docs, "").collect()) == rows[:2]


def test_documents_that_share_an_id_are_judged_by_row(spark, tmp_path):
    rng = random.Random(8)
    texts = [sentence(rng, 60) for _ in range(4)]
    # Made-up rows: id 1 has a text of its own and a copy of another; one row is there twice; one has no id.
    rows = [(0, texts[0]), (1, texts[0]), (1, texts[1]), (2, texts[2]), (2, texts[2]), (None, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(r.text for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == sorted(texts)
    spark.createDataFrame([(0, "Two"), (1, texts[1])], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(rows + [(3, "Two is a number.")], "doc_id bigint, text string")
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(r.text for r in left.collect()) == sorted([t for _, t in rows if t != texts[1]] + ["Two is a number."])


def test_ids_are_decoded_in_a_step_of_their_own(spark, capsys):
    docs = spark.createDataFrame([(1, "some text", "en", "s"), (2, None, "en", "s")], "doc_id bigint, text string, lang string, source string")
    found = corpus_pipeline.encode_tokens(spark, docs, "")
    found.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert [r["exact"] for r in found.collect()] == [True, True]
