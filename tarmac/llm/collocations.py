"""Word phrases that occur together far more often than apart.

Phrases of two to four words are counted in all texts. Counts then form a
stream in prefix order and one in suffix order, and merge joins run along them:
the count of a phrase beside those of its first and last words, and of the
phrases that extend it by a word on either side.

Most word pairs are rare, so a first pass over the texts finds the frequent ones:
hashed pairs are counted in ranges of their hash, and a bitmap of fixed size
marks where frequent ones fall. Pairs are told by 40 bits. The second pass counts the phrases whose pairs are
all marked. A pair marked by chance only costs time; counts are exact, as
they are grouped by the phrases' text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.arrays import mix, powers
from tarmac.session import fresh_dir
from tarmac.sources.tables import read_table

LONGEST = 4
CHUNK_BYTES = 1 << 20
RANGE_BYTES = 1 << 23
MAP_BITS = 26
UNDETERMINED = "und"
_SPACES = np.isin(np.arange(256), (0x20, 0x09))
_BREAKS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_VALUES = np.random.default_rng(12).integers(1, 1 << 63, 256, dtype=np.uint64)
_COUNT, _MOST = np.uint64(24), np.uint64((1 << 24) - 1)
_STEP = np.uint64(0xD6E8FEB86659FD93)


@lru_cache(maxsize=1)
def _bases() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    up = powers(CHUNK_BYTES + 1)
    down = np.full(len(up), pow(int(up[1]), -1, 1 << 64), np.uint64)
    down[0] = 1
    return up, np.multiply.accumulate(down)


class Words:
    """The words of lower-cased text: where they start and end, their hashes,
    and which have the next word in the same piece."""

    def __init__(self, data: np.ndarray):
        self.data = data
        inside = ~(_SPACES | _BREAKS)[data]
        edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
        self.starts, self.ends = edges[::2], edges[1::2]
        piece = np.cumsum(_BREAKS[data], dtype=np.int32)[self.starts]
        self.linked = piece[1:] == piece[:-1]
        # A word's hash is that of all bytes up to its end less those before it.
        sums, (up, down) = np.zeros(len(data) + 1, np.uint64), _bases() if len(data) <= CHUNK_BYTES else _long_bases(len(data))
        np.cumsum(_VALUES[data] * up[:len(data)], out=sums[1:])
        self.hashes = mix((sums[self.ends] - sums[self.starts]) * down[self.starts])

    def pairs(self) -> np.ndarray:
        return mix(self.hashes[:-1] * _STEP + self.hashes[1:])


def _long_bases(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = powers(size + 1)
    down = np.full(len(up), pow(int(up[1]), -1, 1 << 64), np.uint64)
    down[0] = 1
    return up, np.multiply.accumulate(down)


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[str, Words]]:
    """The texts of each language in chunks, cut only where a piece ends."""
    texts: dict[str, list[str]] = {}
    for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
        texts.setdefault(lang, []).append(text or "")
    for lang, own in texts.items():
        data = _LOWER[np.frombuffer("\n".join(own).encode(), np.uint8)]
        at = 0
        while at < len(data):
            end = at + CHUNK_BYTES
            if end < len(data):
                breaks = np.flatnonzero(_BREAKS[data[at:end]])
                while not len(breaks) and end < len(data):
                    # A piece longer than a chunk is read whole.
                    breaks = np.flatnonzero(_BREAKS[data[end:end + CHUNK_BYTES]]) + end - at
                    end += CHUNK_BYTES
                end = at + int(breaks[-1]) + 1 if len(breaks) else len(data)
            yield lang, Words(data[at:end])
            at = end


def _distinct(pairs: np.ndarray) -> np.ndarray:
    """Distinct pairs with their counts added up. A number holds a pair's hash
    and, in the last 24 bits, its count or the largest number that fits."""
    pairs = np.sort(pairs)
    if not len(pairs):
        return pairs
    keys = pairs >> _COUNT
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first] << _COUNT | np.minimum(np.add.reduceat(pairs & _MOST, first), _MOST)


def _seed(lang: str) -> np.uint64:
    return mix(np.array([int.from_bytes(lang.encode()[:8], "little") + len(lang)], np.uint64))[0]


def _pack(pairs: np.ndarray) -> bytes:
    """Sorted pairs as steps between hashes, beside the counts, in byte planes."""
    steps = np.diff(pairs >> _COUNT, prepend=np.uint64(0)) << _COUNT | pairs & _MOST
    return zstandard.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    steps = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1).T.copy(order="C").view(np.uint64).ravel()
    return np.cumsum(steps >> _COUNT, dtype=np.uint64) << _COUNT | steps & _MOST


def _count_pairs(bits: int):
    """Hashed pairs and counts of a batch, packed by range of the hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_distinct((words.pairs()[words.linked] ^ _seed(lang)) & ~_MOST | np.uint64(1))
                     for lang, words in _chunks(batch) if len(words.starts) > 1]
            if not found:
                continue
            pairs = _distinct(np.concatenate(found))
            edges = np.searchsorted(pairs >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
            own = np.flatnonzero(np.diff(edges)).tolist()
            yield pa.RecordBatch.from_arrays(
                [pa.array(own, pa.int32()), pa.array([_pack(pairs[edges[p]:edges[p + 1]]) for p in own], pa.binary())], names=["part", "pairs"])
    return run


def _mark_pairs(bits: int, least: int):
    """The part of the bitmap that a range of hashes covers."""
    def run(group: pa.Table) -> pa.Table:
        pairs = _distinct(np.concatenate([_unpack(p) for p in group["pairs"].to_pylist()]))
        often = pairs[(pairs & _MOST) >= least]
        size = 1 << MAP_BITS - bits
        marks = np.zeros(size, bool)
        marks[(often >> np.uint64(64 - MAP_BITS)).astype(np.int64) % size] = True
        return pa.table({"part": group["part"][:1], "marks": pa.array([np.packbits(marks).tobytes()], pa.binary())})
    return run


def _count_phrases(marks, bits: int):
    """Every word, and every phrase whose pairs are all marked, with its count
    in the batch. The empty phrase counts all words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = 1 << MAP_BITS - bits - 3
        table = np.zeros(1 << MAP_BITS - 3, np.uint8)
        for part, packed in marks.value.items():
            table[part * size:(part + 1) * size] = np.frombuffer(packed, np.uint8)
        for batch in batches:
            for lang, words in _chunks(batch):
                n = len(words.starts)
                if not n:
                    continue
                phrases, counts, sizes = [""], [n], [0]
                raw = words.data.tobytes()
                place = ((words.pairs() ^ _seed(lang)) >> np.uint64(64 - MAP_BITS)).astype(np.int64) if n > 1 else np.zeros(0, np.int64)
                often = words.linked & (table[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1).astype(bool)
                keys, at = words.hashes, np.arange(n)
                for length in range(1, LONGEST + 1):
                    if length > 1:
                        # The last word of the shorter phrase and the next one are a marked pair.
                        more = at + length - 1 < n
                        more[more] = often[at[more] + length - 2]
                        keys, at = keys[more], at[more]
                        keys = mix(keys * _STEP + words.hashes[at + length - 1])
                    _, first, seen = np.unique(keys, return_index=True, return_counts=True)
                    starts, ends = words.starts[at[first]].tolist(), words.ends[at[first] + length - 1].tolist()
                    phrases += [b" ".join(raw[a:b].split()).decode() for a, b in zip(starts, ends)] if length > 1 else \
                        [raw[a:b].decode() for a, b in zip(starts, ends)]
                    counts += seen.tolist()
                    sizes += [length] * len(seen)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(phrases), pa.string()), pa.array(sizes, pa.int32()), pa.array(phrases, pa.string()),
                     pa.array(counts, pa.int64())], names=["lang", "size", "phrase", "n"])
    return run


def count_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30) -> DataFrame:
    """Phrases of one to four words that occur at least ``least`` times in a
    language, as (lang, size, phrase, n); size 0 has the number of all words."""
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "collocations")
    rows = docs.select(F.coalesce(lang, F.lit(UNDETERMINED)).alias("lang"), F.col(text).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(MAP_BITS - 3, max(3, (total // RANGE_BYTES).bit_length()))
    # All parts together are a bitmap of 8 MB, whatever the corpus.
    parts = rows.mapInArrow(_count_pairs(bits), "part int, pairs binary").groupBy("part").applyInArrow(
        _mark_pairs(bits, least), "part int, marks binary").collect()
    marks = spark.sparkContext.broadcast({r["part"]: r["marks"] for r in parts})
    (rows.mapInArrow(_count_phrases(marks, bits), "lang string, size int, phrase string, n bigint")
     .groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("size") == 0))
     .write.parquet(folder))
    return spark.read.parquet(folder)


def score_phrases(counts: DataFrame, most: int = 2000) -> DataFrame:
    """The best phrases of each language from the table of ``count_phrases``.

    With a occurrences of a phrase, and l and r of the two parts that a cut
    between words gives, the score is floor(2000000 a / (l + r)) of the cut with
    the lowest score (ties: the earliest). Phrases that are mostly part of one
    longer phrase (at least 80 percent of a) are left out. Returns lang, rank,
    phrase, a, l, r, n (all words of the language) and score.
    """
    stream = counts.where("size > 0").select("lang", "phrase", "n")
    phrases = counts.where("size > 1").withColumnRenamed("n", "a")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("first"),
        F.expr("substring_index(phrase, ' ', k - size)").alias("rest"))
    left = stream.withColumnsRenamed({"phrase": "first", "n": "l"}).hint("merge")
    right = stream.withColumnsRenamed({"phrase": "rest", "n": "r"}).hint("merge")
    scored = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).withColumn(
        "score", F.expr("cast(a as decimal(20)) * 2000000 div (cast(l as decimal(20)) + r)"))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # A longer phrase that holds this one implies one that adds a single word.
    longer = phrases.where("size > 2").select("lang", F.col("a").alias("longest"), F.explode(F.array(
        F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))).alias("phrase"))
    extended = longer.groupBy("lang", "phrase").agg(F.max("longest").alias("longest")).hint("merge")
    own = best.join(extended, ["lang", "phrase"], "left").where(
        "longest is null or cast(longest as decimal(20)) * 100 < cast(a as decimal(20)) * 80")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    words = counts.where("size = 0").select("lang", "n")
    return own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).join(words, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").cast("bigint").alias("score"))


def mine_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, most: int = 2000) -> DataFrame:
    """The phrases that score best in each language (see ``score_phrases``).

    A to Z are lower-cased. Phrases don't cross punctuation or line ends, and
    words are what spaces and tabs separate. Null texts are empty, a null
    language is ``und``; repeated rows count each time, other columns are
    ignored. Texts of any length are read whole. Without texts, no rows.
    """
    return score_phrases(count_phrases(docs, text, lang, least), most)


def mine_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best phrases of each language in all documents."""
    return mine_phrases(read_table(spark, data_dir, "documents"))
