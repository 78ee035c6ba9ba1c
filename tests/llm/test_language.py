from made_up import documents, empty

from tarmac.llm import language
from tarmac.sources.tables import read_table


def test_held_out_documents_are_recognised(spark, sf01):
    docs = read_table(spark, sf01, "documents").select("doc_id", "lang")
    found = language.identify_documents(spark, sf01).join(docs, "doc_id").where("held_out").toPandas()
    assert (found["lang_pred"] == found["lang"]).mean() > 0.97
    assert found["score"].between(0, 1).all()


def test_texts_without_letters_are_undetermined(spark):
    docs = documents(spark)
    found = language.identify(docs, language.learn_profiles(docs)).collect()
    assert found[0].asDict().keys() == {*docs.columns, "lang_pred"}
    for r in found:
        letters = any(c.isalpha() for c in r["text"] or "")
        assert (r["lang_pred"] in ("en", "fr")) == letters and (r["lang_pred"] == "und") != letters
        assert 0 <= r["score"] <= 1


def test_nothing_to_learn_from(spark):
    assert language.learn_profiles(empty(spark)) == {}
    assert {r["lang_pred"] for r in language.identify(documents(spark), {}).collect()} == {"und"}
    assert language.identify(empty(spark), {}).count() == 0


def test_most_frequent_ngrams_come_first():
    grams, counts = language.top_ngrams("Aa a b", 3)
    assert counts.tolist() == sorted(counts.tolist(), reverse=True)
    assert chr(int(grams[0])) == "a" and counts[0] == 3
