"""Finding benchmark items inside training documents.

Containment search with MinHash: an item's smallest shingle hashes are looked
up in each document's shingles. Items are partitioned by size, which fixes how
many of their hashes are looked up: one more than may be missing at the wanted
containment, so a document that holds the item has at least one of them. Exact
containment of the whole shingle sets then decides. Items too short for a
shingle are looked up as exact runs of their own number of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.arrays import shingle_sets, slices, text_bytes, word_hashes, word_runs
from tarmac.sources.tables import read_table

SHINGLE_WORDS = 5
CONTAINMENT_PERCENT = 80
ITEM_BLOCK = 20_000


class ItemIndex:
    """A block of items: their shingle sets, and per size class the hashes to
    look up with the items that own them. ``short`` has the same for items
    under five words, by their number of words."""

    def __init__(self, ids: list, texts: pa.Array):
        data, offsets = text_bytes(texts)
        self.ids, self.sets = ids, list(shingle_sets(data, offsets, SHINGLE_WORDS, characters=True))
        words, counts, _ = word_hashes(data, offsets, characters=True)
        starts = np.cumsum(counts) - counts
        self.short = []
        for n in range(1, SHINGLE_WORDS):
            members = np.flatnonzero(counts == n)
            if len(members):
                hashes = word_runs(words, n)[starts[members]]
                order = np.argsort(hashes, kind="stable")
                self.short.append((n, hashes[order], members[order]))
        self.classes = []
        sizes = np.array([len(s) for s in self.sets], np.int64)
        classes = np.where(counts < SHINGLE_WORDS, -1, np.floor(np.log2(np.maximum(sizes, 1))))
        for size_class in np.unique(classes[classes >= 0]):
            members = np.flatnonzero(classes == size_class)
            # Hashes are random, so the smallest of a sorted set are a MinHash sketch.
            probes = [self.sets[i][:len(self.sets[i]) * (100 - CONTAINMENT_PERCENT) // 100 + 1] for i in members]
            hashes, owners = np.concatenate(probes), np.repeat(members, [len(p) for p in probes])
            order = np.argsort(hashes, kind="stable")
            least = -(-int(sizes[members].min()) * CONTAINMENT_PERCENT // 100)
            self.classes.append((least, hashes[order], owners[order]))

    def short_items(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Texts with the items under five words that they hold, one shared run each."""
        if not self.short:
            return
        words, counts, _ = word_hashes(data, offsets, characters=True)
        rows = np.repeat(np.arange(len(counts)), counts)
        for n, hashes, owners in self.short:
            runs = word_runs(words, n)
            first, last = (np.searchsorted(hashes, runs, side=side) for side in ("left", "right"))
            hit = np.flatnonzero((last > first) & (rows[:len(runs)] == rows[n - 1:]))
            for row, a, b in np.unique(np.stack((rows[hit], first[hit], last[hit]), axis=1), axis=0).tolist():
                yield from ((row, int(item), 1) for item in owners[a:b])

    def contained(self, document: np.ndarray) -> Iterator[tuple[int, int]]:
        """Items held by a document's sorted shingles, with the shared count."""
        for least, hashes, owners in self.classes:
            if len(document) < least:
                continue
            first = np.searchsorted(hashes, document, side="left")
            hit = first < len(hashes)
            hit[hit] = hashes[first[hit]] == document[hit]
            if not hit.any():
                continue
            last = np.searchsorted(hashes, document[hit], side="right")
            for item in np.unique(np.concatenate([owners[a:b] for a, b in zip(first[hit], last)])):
                own = self.sets[item]
                at = np.minimum(np.searchsorted(document, own), len(document) - 1)
                shared = int((document[at] == own).sum())
                if 100 * shared >= CONTAINMENT_PERCENT * len(own):
                    yield int(item), shared


def find_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
               item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs of a document and an item of which it holds at least 80 % of the
    distinct runs of five words, or the whole of an item under five words.

    Returns ``key``, ``item_key``, ``n_shared`` and ``n_item`` (the item's
    shingles; 1 for a short item). Words are lower-cased for A to Z, and each
    character of a script written without spaces counts as a word. Null and
    empty texts match nothing.
    Items go through memory in blocks of fixed size, each over all documents.
    """
    spark = docs.sparkSession
    key_type, item_type = (t.schema[c].dataType.simpleString() for t, c in ((docs, key), (items, item_key)))
    schema = f"`{key}` {key_type}, `{item_key}` {item_type}, n_shared bigint, n_item bigint"
    wanted = items.select(item_key, item_text).dropna(subset=[item_text])
    blocks = max(1, -(-wanted.count() // ITEM_BLOCK))
    wanted = wanted.withColumn("__block", F.pmod(F.xxhash64(item_text), F.lit(blocks)))
    found = None
    for block in range(blocks):
        rows = wanted.where(F.col("__block") == block).toArrow()
        index = spark.sparkContext.broadcast(ItemIndex(rows[0].to_pylist(), rows[1]))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            held = index.value
            for batch in batches:
                data, offsets = text_bytes(batch.column(1))
                hits = []
                for a, b in slices(offsets, 1 << 22):
                    own_data, own_offsets = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
                    part = shingle_sets(own_data, own_offsets, SHINGLE_WORDS, characters=True)
                    hits += [(a + i, item, n) for i, own in enumerate(part) for item, n in held.contained(own)]
                    hits += [(a + i, item, n) for i, item, n in held.short_items(own_data, own_offsets)]
                rows = [h[0] for h in hits]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())),
                     pa.array([held.ids[h[1]] for h in hits], pa.int64() if item_type == "bigint" else None),
                     pa.array([h[2] for h in hits], pa.int64()),
                     pa.array([len(held.sets[h[1]]) for h in hits], pa.int64())],
                    names=[key, item_key, "n_shared", "n_item"])

        part = docs.select(key, text).mapInArrow(search, schema)
        found = part if found is None else found.union(part)
    return found


def find_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
