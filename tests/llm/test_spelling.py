"""Spelling variants against a comparison of every word with every other."""

import re
import zlib
from collections import Counter

from tarmac.llm.spelling import TRIE_DEPTH, count_words, group_variants


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _expected(counts: dict) -> set:
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    out = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return out


def test_variants_match_brute_force(spark):
    # Made-up words: chains of variants, double letters, accents, ties, and very long ones.
    base = ["spelling", "speling", "spellings", "sppelling", "spellin", "pelling", "sbelling", "sbellin", "über", "uber", "ubere",
            "aaaaa", "aaaaaa", "aaaaaaa", "baaaa", "abcde", "abcdf", "abcdfe", "zabcde", "lonely", "éclair", "eclair", "Éclair"]
    for size in (TRIE_DEPTH - 1, TRIE_DEPTH, TRIE_DEPTH + 1, 3000):
        word = ("lorem" * 600)[:size]
        base += [word, word[:-1] + "q", "q" + word[1:], word[:size // 2] + word[size // 2 + 1:], word + "x"]
    counts = {w: 3 + (i * i) % 40 for i, w in enumerate(dict.fromkeys(base))}
    words = spark.createDataFrame([(w, n, "extra") for w, n in counts.items()], "word string, n bigint, other string")
    assert {tuple(r) for r in group_variants(words).collect()} == _expected(counts)
    assert group_variants(words.limit(0)).collect() == []


def test_words_are_counted_as_defined(spark):
    # Made-up texts: repeated rows, a null text, capitals with and without accents.
    rows = [(i % 60, "Der Überblick bleibt, ÜBERBLICK zählt; fünf-mal KKelvin straßen×weg " * 3) for i in range(200)]
    rows += [(None, None), (None, "bleibt bleibt"), (7, "")]
    counts = Counter()
    for key, text in rows:
        for run in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]+", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if key is None else key}:{run}".encode())
            counts[run if h % 97 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    got = count_words(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {tuple(r) for r in got.collect()} == {(w, n) for w, n in counts.items() if len(w) >= 5 and n >= 3}
