"""Phrase counts and scores against a plain count of every phrase."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tarmac.llm import collocations
from tarmac.llm.collocations import mine_phrases


def _expected(rows, least: int, most: int) -> set:
    counts, words = {}, Counter()
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            own.update(tuple(found[i:i + k]) for k in range(1, 5) for i in range(len(found) - k + 1))
    out = set()
    for lang, own in counts.items():
        often = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in often.items():
            if any(100 * b >= 80 * a for q, b in often.items() if len(q) > len(p)
                   and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))):
                continue
            score, _, left, right = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        out |= {(lang, i + 1, p.decode(), -a, left, right, words[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:most])}
    return out


def test_phrases_match_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    # Made-up texts from few words with set phrases, odd spacing, nulls and one very long text.
    words = ["the", "The", "of", "New", "york", "city", "über", "x", "日本", "a-b", "end mark"]
    parts = ["in the new york city", "of  the", "new\tyork", "x x x x x", ". ", ", ", "\n", "a-b über"]
    rows = [(rng.choice(["en", "de", None]), " ".join(rng.choice(words + parts) for _ in range(rng.randrange(40)))) for _ in range(1500)]
    rows += [("en", None), ("en", ""), ("de", "..."), ("en", " ".join(rng.choice(words) for _ in range(30_000)))]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("n", F.lit("extra")).repartition(3)
    assert {tuple(r) for r in mine_phrases(docs, most=40).collect()} == _expected(rows, 30, 40)
    assert mine_phrases(docs.limit(0)).collect() == []
