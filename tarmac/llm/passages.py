"""Removing repeated passages, found by prefix-free parsing and suffix sorting.

A rolling hash over a text picks trigger positions: of every 43 neighbouring
positions, the one with the smallest hash. Triggers cut the corpus into phrases
that overlap by 49 bytes, so each string of 50 bytes lies whole in one phrase,
and equal strings lie in phrases with equal triggers. The distinct phrases are
the dictionary, and the list of documents that hold each is the parse. Suffixes
of dictionary phrases are sorted within each trigger, which brings equal
50-byte strings together, and the parse tells the first document of each.

Work stays in proportion to the text: phrases travel once, packed by trigger;
copies of a phrase within a task are settled there; only phrases whose trigger
occurs in several documents are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.arrays import mix, packed_text, powers, slices, text_bytes, word_starts
from tarmac.sources.tables import read_table

LENGTH = 50
TRIGGER = 8
NEIGHBOURS = LENGTH - TRIGGER + 1
WIDTH = 96  # holds the longest phrase, LENGTH + NEIGHBOURS - 1, in whole words
BLOCK = 1 << 17
CHUNK = 1 << 22
SORTED_PHRASES = 1 << 14
SORTED_WINDOWS = 1 << 18
BUCKET_BYTES = 4 << 20
_POSITION = np.uint64((1 << 20) - 1)
_BYTES = np.random.default_rng(50).integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACE = np.dtype([("id", "<i8"), ("start", "<i8"), ("count", "u1"), ("trigger", "u1")])


def _window_hashes(data: np.ndarray) -> np.ndarray:
    """Rolling hash of every TRIGGER bytes."""
    power = powers(TRIGGER)
    one = _BYTES[data]
    two = one[:-1] * power[1] + one[1:]
    four = two[:-2] * power[2] + two[2:]
    return mix(four[:-4] * power[4] + four[4:])


def parse(data: np.ndarray, ends: np.ndarray, first: int, last: int):
    """Phrases of the window starts ``first`` to ``last``: their first window,
    number of windows, place of the trigger and hash of the trigger. A window
    crosses no text end in ``ends``."""
    found = []
    for a in range(first, last, BLOCK):
        b = min(a + BLOCK, last, len(data) - LENGTH + 1)
        if b <= a:
            break
        hashes = _window_hashes(data[a:b + LENGTH - 1])
        least = (hashes & ~_POSITION) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while 2 * width <= NEIGHBOURS:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[:b - a], least[NEIGHBOURS - width:NEIGHBOURS - width + b - a])
        at = (least & _POSITION).astype(np.int64)
        valid = np.ones(b - a + 1, bool)
        valid[-1] = False
        for end in (ends[np.searchsorted(ends, a, side="right"):np.searchsorted(ends, b + LENGTH)] - a).tolist():
            valid[max(0, end - LENGTH + 1):max(end, 0)] = False
        turn = at[1:] != at[:-1]
        opens = np.flatnonzero(valid[:-1] & np.concatenate(([True], turn | ~valid[:-2])))
        closes = np.flatnonzero(valid[:-1] & np.concatenate((turn | ~valid[1:-1], [True])))
        found.append((opens + a, closes - opens + 1, at[opens] - opens, hashes[at[opens]]))
    return [np.concatenate(x) for x in zip(*found)] if found else None


def _equal_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal rows together, and where each group starts."""
    # One column of words at a time: a copy of all rows would be large.
    words = rows.view("<u8").T
    hashes = np.zeros(len(rows), np.uint64)
    for word, power in zip(words, powers(len(words) + 1)[1:]):
        hashes += word * power
    hashes = mix(hashes)
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    at = np.flatnonzero(same)
    for word in words:
        same[at] &= word[order[at + 1]] == word[order[at]]
    return order, np.flatnonzero(np.concatenate(([True], ~same)))


def _pack(places: np.ndarray) -> bytes:
    """Records with their bytes turned into planes, which compress well, and
    with each id as the step from the one before."""
    places = places.copy()
    places["id"][1:] -= places["id"][:-1].copy()
    return zstandard.compress(np.ascontiguousarray(places.view(np.uint8).reshape(-1, _PLACE.itemsize).T).tobytes(), 3)


def _unpack(packed: list[bytes]) -> np.ndarray:
    parts = []
    for planes in map(zstandard.decompress, packed):
        rows = np.frombuffer(planes, np.uint8).reshape(_PLACE.itemsize, -1).T
        parts.append(rows.copy(order="C").view(_PLACE).ravel())
        parts[-1]["id"] = np.cumsum(parts[-1]["id"])
    return np.concatenate(parts)


def _phrases(buckets: int):
    """Map side: phrases packed by trigger, and copies settled in this task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(2))
            ids, prints = np.asarray(batch.column(0)), np.asarray(batch.column(1))
            for first in range(0, len(data), CHUNK):
                yield from _packed_phrases(data, offsets, ids, prints, first, buckets)
    return run


def _packed_phrases(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, prints: np.ndarray, first: int,
                    buckets: int) -> Iterator[pa.RecordBatch]:
    """The phrases of the CHUNK window starts from ``first`` on."""
    found = parse(data, offsets[1:], first, min(first + CHUNK, len(data)))
    if found is None or not len(found[0]):
        return
    starts, counts, triggers, hashes = found
    row = np.searchsorted(offsets, starts, side="right") - 1
    places = np.zeros(len(starts), _PLACE)
    places["id"], places["count"], places["trigger"] = ids[row], counts, triggers
    places["start"] = starts - offsets[row] | prints[row] << 43
    padded = np.concatenate((data[first:first + CHUNK + WIDTH], np.zeros(WIDTH, np.uint8)))
    phrases = np.lib.stride_tricks.sliding_window_view(padded, WIDTH)[starts - first]
    for a in range(0, len(phrases), SORTED_PHRASES):
        phrases[a:a + SORTED_PHRASES] *= np.arange(WIDTH) < (counts[a:a + SORTED_PHRASES] + LENGTH - 1)[:, None]
    order, groups = _equal_rows(phrases)
    least = np.repeat(np.minimum.reduceat(places["id"][order], groups), np.diff(groups, append=len(order)))
    settled = np.zeros(len(starts), bool)
    settled[order] = places["id"][order] > least
    bucket = (mix(hashes ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    packer = zstandard.ZstdCompressor(level=6)
    for b in np.flatnonzero(np.diff(edges)).tolist():
        own = order[edges[b]:edges[b + 1]]
        kept, done = own[~settled[own]], own[settled[own]]
        yield pa.RecordBatch.from_arrays(
            [pa.array([b], pa.int32()), pa.array([packer.compress(phrases[kept].tobytes())]),
             pa.array([_pack(places[kept])]), pa.array([_pack(places[done])])],
            names=["bucket", "phrases", "places", "settled"])


def _sort_suffixes(flat: np.ndarray, at: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order the LENGTH-byte strings that start at ``at`` within their groups.

    Sorting goes eight bytes at a time, and a string that no longer equals any
    other drops out. Returns the strings left and a number for each distinct one.
    """
    words = np.ndarray((len(flat) - 7,), ">u8", flat, strides=(1,))
    left = np.arange(len(at))
    for step in (*range(0, LENGTH - 7, 8), LENGTH - 8):
        word = words[at[left] + step].astype(np.uint64)
        order = np.lexsort((word, group))
        word, group, left = word[order], group[order], left[order]
        first = np.concatenate(([True], (word[1:] != word[:-1]) | (group[1:] != group[:-1])))
        number = np.cumsum(first) - 1
        several = np.bincount(number, minlength=1)[number] > 1
        left, group = left[several], number[several]
        if not len(left):
            break
    return left, group


def repeated_windows(phrases: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Runs of windows that also start in a document with a smaller id."""
    base = np.arange(len(places)) * WIDTH + places["trigger"]
    words = np.ndarray((phrases.size - 7,), "<u8", np.ascontiguousarray(phrases), strides=(1,))
    trigger = words[base]
    order = np.argsort(trigger, kind="stable")
    first = np.flatnonzero(np.concatenate(([True], trigger[order][1:] != trigger[order][:-1])))
    ids, size = places["id"][order], np.diff(first, append=len(order))
    shared = np.minimum.reduceat(ids, first) != np.maximum.reduceat(ids, first)
    # Phrases of different triggers share nothing, so a few triggers go at a time.
    runs, group = [places[:0]], np.flatnonzero(shared)
    part = np.cumsum(size[group]) // SORTED_PHRASES
    for own in np.split(group, np.flatnonzero(np.diff(part)) + 1) if len(group) else []:
        rows = np.concatenate([order[first[g]:first[g] + size[g]] for g in own.tolist()])
        runs.append(_repeated_in(phrases[rows], places[rows], np.repeat(own, size[own])))
    return np.concatenate(runs)


def _repeated_in(phrases: np.ndarray, places: np.ndarray, trigger: np.ndarray) -> np.ndarray:
    """The same among phrases with a number for the trigger of each.

    A trigger as common as "he the t" may have any number of phrases, so only
    some of their windows are unfolded at a time.
    """
    # The dictionary: each distinct phrase once, with the first document that has it.
    order, first = _equal_rows(phrases)
    phrase = np.empty(len(order), np.int64)
    phrase[order] = np.repeat(np.arange(len(first)), np.diff(first, append=len(order)))
    entry = order[first]
    count = places["count"][entry].astype(np.int64)
    begin = np.concatenate(([0], np.cumsum(count)))
    earliest = np.repeat(np.minimum.reduceat(places["id"][order], first), count)
    flat, before = phrases.reshape(-1), places["trigger"][entry].astype(np.int64)
    # Equal strings have their trigger equally far from the start, so those of
    # different distances are sorted apart.
    parts = min(NEIGHBOURS, len(earliest) // SORTED_WINDOWS + 1)
    for distances in np.array_split(np.arange(NEIGHBOURS), parts):
        start = np.maximum(before - distances[-1], 0)
        size = np.maximum(np.minimum(before - distances[0] + 1, count) - start, 0)
        own = np.repeat(np.arange(len(entry)), size)
        inside = np.arange(len(own)) + np.repeat(start - np.cumsum(size) + size, size)
        left, group = _sort_suffixes(flat, entry[own] * WIDTH + inside, trigger[entry[own]])
        if len(left):
            heads = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
            left = begin[own[left]] + inside[left]
            earliest[left] = np.repeat(np.minimum.reduceat(earliest[left], heads), np.diff(heads, append=len(left)))
    # Back from the dictionary to every place in the documents.
    return np.concatenate([_later_runs(places[a:a + SORTED_PHRASES], earliest, begin[phrase[a:a + SORTED_PHRASES]])
                           for a in range(0, len(places), SORTED_PHRASES)])


def _later_runs(places: np.ndarray, earliest: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Runs of windows whose ``earliest`` document is not their own; those of a
    place start at ``begin``."""
    count = places["count"].astype(np.int64)
    row = np.repeat(np.arange(len(places)), count)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    again = earliest[begin[row] + inside] < places["id"][row]
    linked = again[1:] & again[:-1] & (row[1:] == row[:-1])
    opens = np.flatnonzero(again & np.concatenate(([True], ~linked)))
    closes = np.flatnonzero(again & np.concatenate((~linked, [True])))
    runs = places[row[opens]]
    runs["start"] += inside[opens]
    runs["count"] = closes - opens + 1
    return runs


def _compare(group: pa.Table) -> pa.Table:
    """Reduce side: all phrases of some triggers, from every task."""
    columns = {c: group[c].to_pylist() for c in ("phrases", "places", "settled")}
    held = bytearray()
    for packed in columns.pop("phrases"):
        held += zstandard.decompress(packed)
    phrases = np.frombuffer(held, np.uint8).reshape(-1, WIDTH)
    places = _unpack(columns["places"])
    runs = repeated_windows(phrases, places) if len(places) else places
    runs = np.concatenate((runs, _unpack(columns["settled"])))
    return pa.table({"id": runs["id"], "print": runs["start"] >> 43, "start": runs["start"] & ((1 << 43) - 1),
                     "count": runs["count"].astype(np.int32)})


def _long_runs(text: np.ndarray, gone: np.ndarray, min_words: int) -> np.ndarray:
    """``gone`` without its runs of fewer than ``min_words`` whole words."""
    edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
    first, last = edges[::2], edges[1::2]
    # A word that the end of a run cuts off starts in the run but doesn't count.
    starts = np.append(word_starts(text, characters=True), True)
    before = np.concatenate(([0], np.cumsum(starts)))
    blank = np.isin(np.append(text, 32), (32, *range(9, 14)))
    words = before[last] - before[first] - ~(starts[last] | blank[last])
    kept = np.zeros(len(text) + 1, np.int64)
    long = words >= min_words
    kept[first[long]] += 1
    kept[last[long]] -= 1
    return np.cumsum(kept)[:-1] > 0


def _cut(keys: list[str], as_text: bool, min_words: int):
    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, kept, removed, spans = [], [], [], []
        runs = batch.column("__runs")
        edges, valid = np.asarray(runs.offsets), np.asarray(runs.is_valid())
        fields = runs.values
        starts, counts = np.asarray(fields.field("start")), np.asarray(fields.field("count"))
        for i in range(batch.num_rows):
            text = np.frombuffer(zstandard.decompress(batch.column("__text")[i].as_py()), np.uint8)
            sizes.append(len(text))
            if valid[i] and edges[i + 1] > edges[i]:
                own = slice(edges[i], edges[i + 1])
                change = np.bincount(starts[own], minlength=len(text) + 1)
                change -= np.bincount(starts[own] + counts[own] + LENGTH - 1, minlength=len(text) + 1)
                gone = np.cumsum(change)[:-1] > 0
                if min_words:
                    gone = _long_runs(text, gone, min_words)
                spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
                removed.append(int(gone.sum()))
                text = text[~gone]
            else:
                spans.append(0)
                removed.append(0)
            text = text.tobytes()
            kept.append(text.decode("utf-8", "ignore") if as_text else text)
        return pa.RecordBatch.from_arrays(
            [*(batch.column(k) for k in keys), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(spans, pa.int64()), pa.array(kept, pa.string() if as_text else pa.binary())],
            names=[*keys, "n_bytes", "n_removed", "n_spans", "kept"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Some rows at a time, so that few texts are unpacked at once.
            ends = np.cumsum(pc.binary_length(batch.column("__text")), dtype=np.int64)
            for a, b in slices(np.concatenate(([0], ends))):
                yield cut(batch.slice(a, b - a))
    return run


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", as_text: bool = False,
                   min_words: int = 0) -> DataFrame:
    """Cut every byte that is part of a 50-byte string which also starts in a
    document with a smaller id. Runs of such bytes with fewer than ``min_words``
    whole words stay; in scripts written without spaces, characters are counted.

    Returns all columns but ``text``, then n_bytes, n_removed, n_spans (runs of
    removed bytes) and ``kept``: the remaining bytes, or with ``as_text`` a
    string without characters that a cut broke. Null texts are empty. A null id
    counts as larger than all others. Rows with the same id never cause each
    other's removal. Columns with the names of new ones are replaced.
    """
    new = ["n_bytes", "n_removed", "n_spans", "kept"]
    # Only where an id occurs twice must a text's hash tell its rows apart.
    repeated = not docs.groupBy(key).count().where("count > 1").isEmpty()
    rows = docs.drop(*new).withColumns({
        "__id": F.coalesce(F.col(key).cast("bigint"), F.lit((1 << 63) - 1)),
        "__print": F.pmod(F.xxhash64(text), F.lit(1 << 20 if repeated else 1))}).withColumnRenamed(text, "__text")
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = max(8, total // BUCKET_BYTES)
    packed = rows.select("__id", "__print", "__text").mapInArrow(
        _phrases(buckets), "bucket int, phrases binary, places binary, settled binary")
    runs = packed.groupBy("bucket").applyInArrow(_compare, "id bigint, print bigint, start bigint, count int")
    runs = runs.groupBy(F.col("id").alias("__id"), F.col("print").alias("__print")).agg(
        F.collect_list(F.struct("start", "count")).alias("__runs"))
    keys = [c for c in docs.columns if c not in (text, *new)]
    schema = ", ".join([f"`{k}` {docs.schema[k].dataType.simpleString()}" for k in keys]
                       + ["n_bytes bigint, n_removed bigint, n_spans bigint", "kept string" if as_text else "kept binary"])
    return (rows.withColumn("__text", packed_text("__text")).join(runs, ["__id", "__print"], "left").select(*keys, "__text", "__runs")
            .mapInArrow(_cut(keys, as_text, min_words), schema))


def clean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without its repeated passages, as sizes and a digest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
