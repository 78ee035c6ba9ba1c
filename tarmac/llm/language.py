"""Language identification by rank-order profiles of letter n-grams.

A language's profile is the list of its most frequent n-grams of one to three
letters. A document's own most frequent n-grams are compared with each profile
by the out-of-place distance: how far every n-gram stands from its place in
the profile, at most the profile's length when it is missing there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.tables import read_table

PROFILE_SIZE = 300
TRAINING_TEXTS = 1500
UNDETERMINED = "und"
_BITS = np.uint64(21)


@lru_cache(maxsize=1)
def _letter_table() -> np.ndarray:
    """1 for every code point that is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)], bool)


def top_ngrams(text: str, size: int | None) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text, most frequent first (ties by n-gram), and their
    counts. Words are runs of letters, lower-cased, with a space at each end."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letter_table()[codes]
    # Runs of other characters shrink to one separator, written as 0.
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    codes = np.where(letter, codes, 0)[keep].astype(np.uint64)
    if not letter.any():
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    codes = np.concatenate(([0], codes, [0])).astype(np.uint64)
    two = (codes[:-1] << _BITS) | codes[1:]
    three = (two[:-1] << _BITS) | codes[2:]
    middle = codes[1:-1]
    grams = np.concatenate((codes[codes > 0], two[(codes[:-1] > 0) | (codes[1:] > 0)] | np.uint64(1 << 63),
                            three[middle > 0]))
    grams.sort()
    first = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
    counts = np.diff(first, append=len(grams))
    if size and len(first) > size:
        floor = np.partition(counts, len(counts) - size)[len(counts) - size]
        first, counts = first[counts >= floor], counts[counts >= floor]
    order = np.argsort(-counts, kind="stable")[:size]
    return grams[first[order]], counts[order]


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang",
                   size: int = PROFILE_SIZE, max_texts: int = TRAINING_TEXTS) -> dict[str, np.ndarray]:
    """A profile per language from at most about ``max_texts`` whole texts of
    each, chosen by a hash of the text. Rows without text or language are left
    out. Only the ``size`` best n-grams of a language reach the driver."""
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    seen = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not seen:
        return {}
    share = F.create_map(*[F.lit(x) for k, n in seen.items() for x in (k, min(1.0, max_texts / n))])
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, dict[int, int]] = {}
        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = totals.setdefault(name, {})
                for gram, n in zip(*(x.tolist() for x in top_ngrams(value.as_py(), None))):
                    own[gram] = own.get(gram, 0) + n
        for name, own in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(own), pa.string()),
                 pa.array(np.fromiter(own, np.uint64, len(own)).view(np.int64)),
                 pa.array(own.values(), pa.int64())], names=["lang", "gram", "n"])

    grams = (chosen.mapInArrow(count, "lang string, gram bigint, n bigint")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    profiles = {}
    for name in sorted(seen):
        best = grams.where(F.col("lang") == name).orderBy(F.desc("n"), "gram").limit(size).collect()
        if best:
            profiles[name] = np.array([r["gram"] for r in best], np.int64).view(np.uint64)
    return profiles


class Classifier:
    """Places of every profile n-gram, one column per language."""

    def __init__(self, profiles: dict[str, np.ndarray], size: int):
        self.names, self.size = sorted(profiles), size
        self.grams = np.unique(np.concatenate([profiles[n] for n in self.names]))
        self.places = np.full((len(self.grams) + 1, len(self.names)), -1)
        for column, name in enumerate(self.names):
            self.places[np.searchsorted(self.grams, profiles[name]), column] = np.arange(len(profiles[name]))

    def predict(self, text: str) -> tuple[str, float]:
        grams, _ = top_ngrams(text, self.size)
        if not len(grams):
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        places = self.places[np.where(self.grams[at] == grams, at, -1)]
        apart = np.where(places < 0, self.size, np.abs(places - np.arange(len(grams))[:, None])).sum(axis=0)
        best = int(apart.argmin())
        return self.names[best], float(1 - apart[best] / (self.size * len(grams)))


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text",
             size: int = PROFILE_SIZE) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (1: every n-gram in its place, 0: none
    known) to every row. Texts that are null or have no letter, and all texts
    when no profile was learned, get ``und`` with score 0. Equal distances go
    to the language that sorts first. Columns of these names are replaced."""

    @F.pandas_udf("lang_pred string, score double")
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = Classifier(profiles, size) if profiles else None
        for values in texts:
            yield pd.DataFrame([model.predict(v) if model and v else (UNDETERMINED, 0.0) for v in values],
                               columns=["lang_pred", "score"])

    return (docs.withColumn("__found", run(F.col(text)))
            .withColumns({"lang_pred": F.col("__found.lang_pred"), "score": F.col("__found.score")})
            .drop("__found"))


def held_out(key: str = "doc_id") -> F.Column:
    """A fixed third of the documents, chosen by id, kept out of training."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents
    that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    profiles = learn_profiles(docs.where(~held_out()))
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), profiles).drop("text")
