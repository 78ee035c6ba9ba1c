"""Language-model scores from a hierarchical Pitman-Yor process.

Words are dishes. A restaurant for each previous word serves the words that
follow it. Its parent is the restaurant of that word's ending (last two bytes),
of which there are at most 65,536, and these share one root, whose base is
open-ended: its new tables are words never seen. Gibbs sweeps reseat the
customers of every dish in every restaurant, given the tables of the sweep
before, and each table sends one customer to the parent. Predictive
probabilities are averaged over the last sweeps.

All counts of a word lie in one bucket, so buckets are sampled independently.
Totals of the endings are shared by all; those of the previous words grow with
the corpus and are added up and handed back in a shuffle. A dish with a single
customer always has one table, so sweeps carry only the other dishes. Scoring
sends each document's words to the buckets; very frequent words are spread
over several. It takes half of the documents at a time, because the words sent
are larger than the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.arrays import mix, text_bytes, word_hashes
from tarmac.session import fresh_dir, one_use_shuffles
from tarmac.sources.tables import read_table

ENDINGS = 1 << 16
STRENGTH = 1.0
BURN_IN, SAMPLES = 2, 3
CHUNK_BYTES, CHUNK_ROWS = 1 << 24, 1 << 16
BUCKET_BYTES = 8 << 20
# Every bucket writes to every part, so there are fewer parts than buckets.
BUCKETS_A_PART = 4
SPREAD_WORDS = 100_000
HALVES = 2
END = np.uint64(0x2545F4914F6CDD1D)
_PACKED = "bucket int, chunk bigint, kind string, data array<binary>"
_TYPES = {"pairs": ("u8", "u4", "u8", "u8"), "seats": ("u8", "u4", "u2", "u4", "u4", "u8", "u8"),
          "sums": ("u2", "f8", "f8", "i8"), "chances": ("u8", "u4", "u8", "f4"), "endings": ("u8", "u4", "u2", "u8"),
          "totals": ("u8",) * (SAMPLES + 2), "words": ("u8", "u4", "u8", "u2"), "unseen": ("u8", "i8", "u2") + ("f4",) * SAMPLES,
          "rows": ("i8", "u1", "i8")}
_ENDING = np.uint64(32)
_LOW_BITS = np.uint64((1 << 40) - 1)


def _pack(*arrays: np.ndarray) -> list[bytes]:
    """Arrays as byte planes, which compress well."""
    return [zstandard.compress(np.ascontiguousarray(a.view(np.uint8).reshape(len(a), -1).T).tobytes(), 3)
            for a in map(np.ascontiguousarray, arrays)]


def _unpack(data: list[bytes], kind: str) -> list[np.ndarray]:
    types = _TYPES[kind] + ("u4",) * (len(data) - len(_TYPES[kind]))
    return [np.frombuffer(zstandard.decompress(d), np.uint8).reshape(np.dtype(t).itemsize, -1).T.copy(order="C")
            .view(t).ravel() for d, t in zip(data, types)]


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Tokens of some rows at a time: word, restaurant and row of each."""
    data, offsets = text_bytes(batch.column("text"))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), first + CHUNK_ROWS, batch.num_rows)
        words, counts, endings = word_hashes(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        stops = np.cumsum(counts)
        tokens = np.insert(words, stops, END)
        # What stands before a token: its text's previous word, or 0. A word is
        # told by its ending and 32 bits of its hash.
        before = endings.astype(np.uint64) << _ENDING | words >> np.uint64(64) - _ENDING
        context = np.insert(before, stops - counts, 0)
        yield first, last, tokens, context, np.repeat(np.arange(last - first), counts + 1)
        first = last


def _bucket(words: np.ndarray, part: np.ndarray | int, buckets: int) -> np.ndarray:
    return (mix(words + np.asarray(part, np.uint64) * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(buckets)).astype(np.int64)


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination starts in sorted keys."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for k in keys:
        new[1:] |= k[1:] != k[:-1]
    return np.flatnonzero(new)


def _tally(words: np.ndarray, contexts: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Distinct words, their number of restaurants, these, and the customers."""
    order = np.lexsort((contexts, words))
    words, contexts = words[order], contexts[order]
    pair = _runs(words, contexts)
    counts = np.add.reduceat(counts[order], pair) if len(pair) else counts
    word = _runs(words[pair])
    return [words[pair][word], np.diff(word, append=len(pair)).astype("u4"), contexts[pair], counts.astype("u8")]


def _count(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, tokens, contexts, _ in _chunks(batch):
                words, sizes, contexts, counts = _tally(tokens, contexts, np.ones(len(tokens), np.int64))
                yield from _by_bucket(_bucket(words, 0, buckets), words, sizes, [contexts, counts], 0, "pairs")
    return run


def _by_bucket(bucket, words, sizes, columns, chunk, kind) -> Iterator[pa.RecordBatch]:
    """Words with their entries as one packed row for each bucket."""
    order = np.argsort(bucket, kind="stable")
    edges = _runs(bucket[order])
    start = np.cumsum(sizes.astype(np.int64)) - sizes
    for a, b in zip(edges, [*edges[1:], len(order)]):
        own = order[a:b]
        size = sizes[own].astype(np.int64)
        entries = np.repeat(start[own] - np.cumsum(size) + size, size) + np.arange(size.sum())
        yield _row(int(bucket[own[0]]), chunk, kind, _pack(words[own], sizes[own], *(c[entries] for c in columns)))


def _row(bucket: int, chunk: int, kind: str, data: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), pa.array([chunk], pa.int64()), pa.array([kind]),
                                       pa.array([data], pa.list_(pa.binary()))], names=["bucket", "chunk", "kind", "data"])


def _merge(group: pa.Table) -> pa.Table:
    parts = [_unpack(d, "pairs") for d in group["data"].to_pylist()]
    merged = _tally(np.concatenate([np.repeat(p[0], p[1]) for p in parts]), np.concatenate([p[2] for p in parts]),
                    np.concatenate([p[3] for p in parts]).astype(np.int64))
    return pa.Table.from_batches([_row(group["bucket"][0].as_py(), 0, "pairs", _pack(*merged))])


def _first_seats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """To begin with, each restaurant has one table for each of its dishes."""
    for batch in batches:
        for bucket, data in zip(batch.column("bucket").to_pylist(), batch.column("data").to_pylist()):
            words, sizes, contexts, counts = _unpack(data, "pairs")
            word, ending = np.repeat(np.arange(len(words)), sizes), (contexts >> _ENDING).astype("u2")
            start, several = _runs(word, ending), counts > 1
            more = np.add.reduceat(several.astype("u4"), start)
            alone = np.diff(start, append=len(word)) - more
            yield _row(bucket, 0, "seats", _pack(
                words, np.bincount(word[start], minlength=len(words)).astype("u4"), ending[start], alone.astype("u4"),
                more.astype("u4"), contexts[several], counts[several], np.ones(several.sum(), "u4"), np.ones(len(start), "u4")))


def _places(contexts: np.ndarray, parts: int) -> tuple:
    """Distinct contexts, where each entry is among them, and which of them go
    to each part."""
    distinct, at = np.unique(contexts, return_inverse=True)
    part = _bucket(distinct, 0, parts)
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(parts + 1))
    return distinct, at, {p: order[edges[p]:edges[p + 1]] for p in np.flatnonzero(np.diff(edges)).tolist()}


def _tell(parts: int, kind: str, columns):
    """Sums of some columns by context, to the parts that add them up. Rows of
    kind ``ask`` get the totals back."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, data in zip(batch.column("bucket").to_pylist(), batch.column("data").to_pylist()):
                contexts, *values = columns(data)
                distinct, at, own = _places(contexts, parts)
                sums = [np.bincount(at, v, len(distinct)).astype("u8") for v in values]
                for part, here in own.items():
                    yield _row(part, bucket, kind, _pack(distinct[here], *(x[here] for x in sums)))
    return run


def _pair_totals(data: list[bytes]) -> tuple:
    _, _, contexts, counts = _unpack(data, "pairs")
    return contexts, counts, counts == 1


def _pair_contexts(data: list[bytes]) -> tuple:
    contexts = _unpack(data, "pairs")[2]
    return contexts, np.zeros(len(contexts))


def _seat_totals(samples: int):
    def columns(data: list[bytes]) -> tuple:
        found = _unpack(data, "seats")
        return found[5], np.zeros(len(found[5])), *found[7::2][-samples:]
    return columns


def _add_up(group: pa.Table) -> pa.Table:
    """Customers and tables of some restaurants, and the answers to who asked."""
    part, kinds, homes = group["bucket"][0].as_py(), group["kind"].to_pylist(), group["chunk"].to_pylist()
    sent = [_unpack(d, "totals") for d in group["data"].to_pylist()]
    width = max(map(len, sent))
    # Tables of single customers are the same in every sample.
    sent = [s + s[-1:] * (width - len(s)) for s in sent]
    contexts, at = np.unique(np.concatenate([s[0] for s in sent]), return_inverse=True)
    sums = [np.bincount(at, np.concatenate([s[i] for s in sent]), len(contexts)).astype("u8") for i in range(1, width)]
    out, end = [_row(part, 0, "totals", _pack(contexts, *sums))], 0
    for kind, home, own in zip(kinds, homes, sent):
        end += len(own[0])
        if kind == "ask":
            out.append(_row(home, part, "answer", _pack(*(x[at[end - len(own[0]):end]] for x in sums))))
    return pa.Table.from_batches(out)


def _answers(group: pa.Table, contexts: np.ndarray, parts: int) -> list[np.ndarray]:
    """The totals that were asked for, for each entry of ``contexts``."""
    distinct, at, own = _places(contexts, parts)
    out = np.zeros((SAMPLES + 1, len(distinct)), np.int64)
    for kind, part, data in zip(group["kind"].to_pylist(), group["chunk"].to_pylist(), group["data"].to_pylist()):
        if kind == "answer":
            for i, values in enumerate(_unpack(data, "totals")):
                out[i, own[part]] = values
    return [x[at] for x in out]


def _only(group: pa.Table, kind: str) -> list[bytes]:
    return group["data"][group["kind"].to_pylist().index(kind)].as_py()


@dataclass
class Totals:
    """What all buckets share: the corpus's size, customers and tables of each
    ending for every sample, the discounts of previous words, endings and root,
    the number of parts that the previous words' totals are in, and that of the
    model's buckets."""
    tokens: int
    words: int
    customers: list[np.ndarray]
    tables: list[np.ndarray]
    discounts: list[float]
    parts: int
    buckets: int
    restaurants: DataFrame | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"restaurants": None}

    def root(self, sample: int, customers: np.ndarray) -> np.ndarray:
        """The root's probability of words with so many customers there."""
        return (customers - self.discounts[2]) / (STRENGTH + self.tables[sample].sum())

    def unseen(self, sample: int) -> float:
        """The root's probability of a word never seen."""
        return (STRENGTH + self.discounts[2] * self.words) / (STRENGTH + self.tables[sample].sum())

    def ending(self, sample: int, endings: np.ndarray, root, customers=0, tables=0) -> np.ndarray:
        """The probability of words after an ending, from their customers and
        tables there and the root's probability."""
        new = STRENGTH + self.discounts[1] * self.tables[sample][endings]
        return (customers - self.discounts[1] * tables + new * root) / (STRENGTH + self.customers[sample][endings])


def _seat(rng, counts: np.ndarray, weight: np.ndarray, discount: float) -> np.ndarray:
    """Tables after ``counts`` customers of a dish came in one by one; a new
    table opens in proportion to ``weight``. The first 32 are seated singly,
    later ones in groups of an eighth of those already there."""
    tables = np.ones(len(counts), np.int64)
    left, seated = np.flatnonzero(counts > 1), 1
    while len(left):
        group = np.minimum(max(1, seated // 8 if seated >= 32 else 1), counts[left] - seated)
        chance = weight[left] / (weight[left] + seated + group / 2 - 0.5 - discount * tables[left])
        tables[left] += rng.binomial(group, np.clip(chance, 0, 1))
        seated += max(1, seated // 8 if seated >= 32 else 1)
        left = left[counts[left] > seated]
    return tables


def _by_ending(found: list[np.ndarray], sample: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Customers and tables of each word after each ending, and its customers
    at the root."""
    _, sizes, endings, alone, more, *_ = found
    seats, tables = found[7 + 2 * sample:][:2] if sample >= 0 else found[-2:]
    group = np.repeat(np.arange(len(endings)), more)
    customers = alone + np.bincount(group, seats, len(endings)).astype(np.int64)
    root = np.add.reduceat(tables.astype(np.int64), np.cumsum(sizes.astype(np.int64)) - sizes)
    return customers, tables.astype(np.int64), root


def _sweep(totals: Totals, sweep: int, keep: bool):
    """Reseat every dish; ``keep`` adds the new tables to the samples instead
    of replacing the last ones."""
    def run(group: pa.Table) -> pa.Table:
        bucket, data = group["bucket"][0].as_py(), _only(group, "seats")
        found = _unpack(data, "seats")
        _, sizes, endings, alone, more, contexts, counts, *_ = found
        customers, tables, root = _by_ending(found, -1)
        root = np.repeat(totals.root(-1, root), sizes)
        after = np.repeat(np.arange(len(endings)), more)
        weight = ((STRENGTH + totals.discounts[0] * _answers(group, contexts, totals.parts)[1])
                  * totals.ending(-1, endings, root, customers, tables)[after])
        rng = np.random.default_rng([bucket, sweep])
        seats = _seat(rng, counts.astype(np.int64), weight, totals.discounts[0])
        customers = alone + np.bincount(after, seats, len(endings)).astype(np.int64)
        tables = _seat(rng, customers, (STRENGTH + totals.discounts[1] * totals.tables[-1][endings]) * root, totals.discounts[1])
        return pa.Table.from_batches([_row(bucket, 0, "seats", data[:len(data) - 2 * (not keep)]
                                           + _pack(seats.astype("u4"), tables.astype("u4")))])
    return run


def _sums(seats: DataFrame) -> tuple[np.ndarray, np.ndarray, dict]:
    """Customers and last tables by ending; then the corpus's tokens and words,
    and how often counts are 1 or 2 at each level."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("data").to_pylist():
                found = _unpack(data, "seats")
                words, _, endings, alone, _, _, counts, *_ = found
                own, last, root = _by_ending(found, -1)
                customers = np.bincount(endings, own, ENDINGS).astype(np.int64)
                tables = np.bincount(endings, last, ENDINGS).astype(np.int64)
                used = np.flatnonzero(customers)
                extra = [int(alone.sum()) + int(counts.sum()), len(words), int(alone.sum()), (counts == 2).sum(),
                         *((x == n).sum() for x in (own, root) for n in (1, 2))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate((used, -1 - np.arange(8)))), pa.array(np.concatenate((customers[used], extra))),
                     pa.array(np.concatenate((tables[used], np.zeros(8, np.int64))))], names=["at", "customers", "tables"])

    found = (seats.mapInArrow(run, "at bigint, customers bigint, tables bigint").groupBy("at")
             .agg(F.sum("customers").alias("customers"), F.sum("tables").alias("tables")).collect())
    customers, tables = np.zeros(ENDINGS, np.int64), np.zeros(ENDINGS, np.int64)
    extra = {r["at"]: r["customers"] for r in found if r["at"] < 0}
    for r in found:
        if r["at"] >= 0:
            customers[r["at"]], tables[r["at"]] = r["customers"], r["tables"]
    return customers, tables, extra


def _discount(once: int, twice: int) -> float:
    """The usual estimate from how many counts are 1 and 2."""
    return min(0.95, max(0.05, once / max(1, once + 2 * twice)))


def _finish(totals: Totals):
    """Probabilities of all pairs seen, and what gives those of other pairs."""
    def run(group: pa.Table) -> pa.Table:
        bucket, found = group["bucket"][0].as_py(), _unpack(_only(group, "seats"), "seats")
        words, sizes, contexts, counts = _unpack(_only(group, "pairs"), "pairs")
        customers, *tables = _answers(group, contexts, totals.parts)
        word, several = np.repeat(np.arange(len(words)), sizes), counts > 1
        start = _runs(word, contexts >> _ENDING)
        size = np.diff(start, append=len(word))
        chance, above = np.zeros(len(contexts)), []
        for s in range(SAMPLES):
            own, last, root = _by_ending(found, s)
            above += [own.astype("u4"), last.astype("u4")]
            parent = totals.ending(s, found[2], np.repeat(totals.root(s, root), found[1]), own, last)
            seats = np.ones(len(contexts))
            seats[several] = found[7 + 2 * s]
            chance += counts - totals.discounts[0] * seats + (STRENGTH + totals.discounts[0] * tables[s]) * np.repeat(parent, size)
        chance /= SAMPLES * (STRENGTH + customers)
        return pa.Table.from_batches([
            _row(bucket, 0, "chances", _pack(words, sizes, contexts, np.log10(chance).astype("f4"))),
            _row(bucket, 0, "endings", _pack(words, found[1], found[2], np.add.reduceat(counts.astype("u8"), start), *above))])
    return run


def _drop(spark: SparkSession, folder: str) -> None:
    """Remove a table that this fit wrote and no longer reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def fit(docs: DataFrame, text: str = "text") -> tuple[DataFrame, Totals]:
    """Learn from all texts: the probabilities after seating, by bucket of
    words, and the totals. Null texts count as empty, with only their end."""
    with one_use_shuffles(docs.sparkSession):
        return _fit(docs, text)


def _fit(docs: DataFrame, text: str) -> tuple[DataFrame, Totals]:
    spark = docs.sparkSession
    folder = fresh_dir(spark, "language-model")
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = max(12, size // BUCKET_BYTES)
    parts = max(12, buckets // BUCKETS_A_PART)

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def grouped(rows: DataFrame, function) -> DataFrame:
        return rows.groupBy("bucket").applyInArrow(function, _PACKED)

    pairs = kept(grouped(docs.select(F.col(text).alias("text")).mapInArrow(_count(buckets), _PACKED), _merge), "pairs")
    single = kept(grouped(pairs.mapInArrow(_tell(parts, "told", _pair_totals), _PACKED), _add_up), "single")
    seats = kept(pairs.mapInArrow(_first_seats, _PACKED), "0")
    customers, tables, extra = _sums(seats)
    totals = Totals(extra.get(-1, 0), extra.get(-2, 0), [customers], [tables],
                    [_discount(extra.get(-i, 0), extra.get(-i - 1, 0)) for i in (3, 5, 7)], parts, buckets)
    for sweep in range(1, BURN_IN + SAMPLES + 1):
        keep = sweep > BURN_IN + 1
        asked = grouped(single.union(seats.mapInArrow(_tell(parts, "ask", _seat_totals(1)), _PACKED)), _add_up)
        seats = kept(grouped(asked.where("kind = 'answer'").union(seats), _sweep(totals, sweep, keep)), str(sweep))
        customers, tables, _ = _sums(seats)
        _drop(spark, f"{folder}/{sweep - 1}")
        totals.customers = totals.customers + [customers] if keep else [customers]
        totals.tables = totals.tables + [tables] if keep else [tables]
    asked = kept(grouped(single.union(seats.mapInArrow(_tell(parts, "told", _seat_totals(SAMPLES)), _PACKED))
                         .union(pairs.mapInArrow(_tell(parts, "ask", _pair_contexts), _PACKED)), _add_up), "totals")
    totals.restaurants = kept(asked.where("kind = 'totals'"), "restaurants")
    model = kept(grouped(asked.where("kind = 'answer'").union(pairs).union(seats), _finish(totals)), "model")
    for name in ("pairs", "single", "totals", BURN_IN + SAMPLES):
        _drop(spark, f"{folder}/{name}")
    return model, totals


def _frequent(model: DataFrame, totals: Totals, buckets: int) -> dict[int, int]:
    """Into how many parts to spread each word that alone would outweigh a
    bucket. At most ``SPREAD_WORDS`` words can be so frequent."""
    most = max(totals.tokens // min(buckets, SPREAD_WORDS), 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("data").to_pylist():
                words, sizes, _, counts, *_ = _unpack(data, "endings")
                total = np.add.reduceat(counts.astype(np.int64), np.cumsum(sizes.astype(np.int64)) - sizes)
                often = total > most // 8
                yield pa.RecordBatch.from_arrays([pa.array(words[often].view(np.int64)), pa.array(total[often] * 8 // most + 1)],
                                                 names=["word", "parts"])

    return {r["word"]: r["parts"] for r in model.where("kind = 'endings'").mapInArrow(run, "word bigint, parts bigint").collect()}


def _parts(words: np.ndarray, names: np.ndarray, parts: np.ndarray) -> np.ndarray:
    if not len(names):
        return np.ones(len(words), np.int64)
    at = np.minimum(np.searchsorted(names, words), len(names) - 1)
    return np.where(names[at] == words, parts[at], 1)


def _send_words(buckets: int, names: np.ndarray, parts: np.ndarray, half: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = (TaskContext.get().partitionId() * HALVES + half) << 32
        for batch in batches:
            ids, held = np.asarray(batch.column("id")), np.asarray(batch.column("mark"))
            for first, last, tokens, contexts, rows in _chunks(batch):
                chunk += 1
                yield _row(chunk % buckets, chunk, "rows", _pack(ids[first:last], held[first:last].astype("u1"),
                                                                 np.bincount(rows, minlength=last - first)))
                # Equal pairs lie together, which compresses better. Words that
                # start with the same 24 bits may take turns.
                order = np.argsort(tokens & ~_LOW_BITS | contexts & _LOW_BITS, kind="stable")
                start = _runs(tokens[order])
                words, sizes = tokens[order][start], np.diff(start, append=len(order)).astype("u4")
                part = np.uint64(chunk) % _parts(words, names, parts).astype(np.uint64)
                yield from _by_bucket(_bucket(words, part, buckets), words, sizes,
                                      [contexts[order], rows[order].astype("u2")], chunk, "words")
    return run


def _send_model(buckets: int, names: np.ndarray, parts: np.ndarray, placed: bool):
    """The model's words to every bucket that scores them. If they are ``placed``,
    each is in its first bucket already."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, kind, data in zip(*(batch.column(c).to_pylist() for c in ("bucket", "kind", "data"))):
                if placed:
                    yield _row(bucket, 0, kind, data)
                words, sizes, *columns = _unpack(data, kind)
                copies = _parts(words, names, parts)
                start = np.cumsum(sizes.astype(np.int64)) - sizes
                for part in range(int(placed), int(copies.max())):
                    own = np.flatnonzero(copies > part)
                    size = sizes[own].astype(np.int64)
                    entries = np.repeat(start[own] - np.cumsum(size) + size, size) + np.arange(size.sum())
                    yield from _by_bucket(_bucket(words[own], part, buckets), words[own], sizes[own],
                                          [c[entries] for c in columns], 0, kind)
    return run


def _key(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    return mix(words + mix(others + np.uint64(0x9E3779B97F4A7C15)))


def _find(keys: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Where each key is among sorted ones, or -1."""
    if not len(keys):
        return np.full(len(asked), -1)
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return np.where(keys[at] == asked, at, -1)


def _score(totals: Totals):
    """Sums for the tokens whose pair was seen; others go on to the totals of
    their previous word."""
    def run(group: pa.Table) -> pa.Table:
        kinds, chunks, data = (group[c].to_pylist() for c in ("kind", "chunk", "data"))

        def model(kind: str, extra: int = 0) -> list[np.ndarray]:
            parts = [_unpack(d, kind) for k, d in zip(kinds, data) if k == kind]
            return [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0, t) for t in _TYPES[kind] + ("u4",) * extra]

        words, sizes, contexts, chance = model("chances")
        pairs = _key(np.repeat(words, sizes), contexts)
        order = np.argsort(pairs)
        pairs, chance = pairs[order], chance[order]
        words, sizes, endings, counts, *above = model("endings", 2 * SAMPLES)
        first = np.cumsum(sizes.astype(np.int64)) - sizes
        add = lambda x: np.add.reduceat(x.astype(np.int64), first) if len(words) else np.zeros(0, np.int64)
        after = _key(np.repeat(words, sizes), endings.astype(np.uint64))
        by_after, by_word = np.argsort(after), np.argsort(words)
        after, names, total = after[by_after], words[by_word], add(counts)[by_word]
        root = [totals.root(s, add(above[2 * s + 1]))[by_word] for s in range(len(totals.tables))]
        above = [x[by_after].astype(np.int64) for x in above]
        out, others = [], []
        for kind, chunk, packed in zip(kinds, chunks, data):
            if kind == "rows":
                out.append(_row(0, chunk, "rows", packed))
            if kind != "words":
                continue
            asked, size, context, rows = _unpack(packed, "words")
            at = np.repeat(_find(names, asked), size)
            asked, seen = np.repeat(asked, size), at >= 0
            pair = _find(pairs, _key(asked, context))
            score = np.where(pair >= 0, chance[pair] if len(chance) else 0, 0).astype(float)
            count = np.zeros(len(at), np.int64)
            count[seen] = total[at[seen]]
            base = np.log10((count + 1) / (totals.tokens + totals.words + 1))
            own = np.unique(rows)
            sums = [np.bincount(rows, x, int(own[-1]) + 1)[own] for x in (score, base, seen)]
            out.append(_row(0, chunk, "sums", _pack(own, sums[0], sums[1], sums[2].astype(np.int64))))
            new = np.flatnonzero(pair < 0)
            ending = (context[new] >> _ENDING).astype(np.int64)
            entry, at = _find(after, _key(asked[new], ending.astype(np.uint64))), at[new]
            parents = []
            for s in range(SAMPLES):
                parent = np.full(len(new), totals.unseen(min(s, len(root) - 1)))
                parent[at >= 0] = root[s][at[at >= 0]]
                held = [np.where(entry >= 0, x[entry], 0) if len(x) else 0 for x in above[2 * s:2 * s + 2]]
                parents.append(totals.ending(s, ending, parent, *held).astype("f4"))
            others.append([context[new], np.full(len(new), chunk), rows[new], *parents])
        if others:
            # One row for each part, whatever the number of chunks.
            others = [np.concatenate(x) for x in zip(*others)]
            part = _bucket(others[0], 0, totals.parts)
            order = np.argsort(part, kind="stable")
            edges = np.searchsorted(part[order], np.arange(totals.parts + 1))
            for p in np.flatnonzero(np.diff(edges)).tolist():
                out.append(_row(p, 0, "unseen", _pack(*(x[order[edges[p]:edges[p + 1]]] for x in others))))
        return pa.Table.from_batches(out, _row(0, 0, "", []).schema)
    return run


def _score_unseen(totals: Totals):
    """Sums for the tokens whose pair was never seen."""
    def run(group: pa.Table) -> pa.Table:
        kinds, data = group["kind"].to_pylist(), group["data"].to_pylist()
        known = _unpack(data[kinds.index("totals")], "totals") if "totals" in kinds else [np.zeros(0, "u8")] * (SAMPLES + 2)
        # Adding in a fixed order keeps the last digits the same in every run.
        sent = [_unpack(d, "unseen") for d in sorted(d for k, d in zip(kinds, data) if k == "unseen")]
        out = []
        if sent:
            contexts, chunks, rows, *parents = (np.concatenate(x) for x in zip(*sent))
            at = _find(known[0], contexts)
            customers, *tables = [np.where(at >= 0, x[at], 0).astype(float) if len(x) else np.zeros(len(at)) for x in known[1:]]
            chance = sum((STRENGTH + totals.discounts[0] * t) * p for t, p in zip(tables, parents)) / SAMPLES / (STRENGTH + customers)
            order = np.lexsort((rows, chunks))
            chunks, rows = chunks[order], rows[order]
            start = _runs(chunks, rows)
            score, chunks, rows = np.add.reduceat(np.log10(chance)[order], start), chunks[start], rows[start]
            edges = _runs(chunks)
            for a, b in zip(edges, [*edges[1:], len(chunks)]):
                none = np.zeros(b - a)
                out.append(_row(0, int(chunks[a]), "sums", _pack(rows[a:b], score[a:b], none, none.astype(np.int64))))
        return pa.Table.from_batches(out, _row(0, 0, "", []).schema)
    return run


def _gather(group: pa.Table) -> pa.Table:
    """All sums of one chunk's rows."""
    kinds, data = group["kind"].to_pylist(), group["data"].to_pylist()
    ids, marks, tokens = _unpack(data[kinds.index("rows")], "rows")
    score, base, known = np.zeros(len(ids)), np.zeros(len(ids)), np.zeros(len(ids), np.int64)
    # Adding in a fixed order keeps the last digits the same in every run.
    for packed in sorted(d for k, d in zip(kinds, data) if k == "sums"):
        at, *sums = _unpack(packed, "sums")
        for whole, part in zip((score, base, known), sums):
            whole[at] += part
    return pa.table({"id": ids, "mark": marks.astype(bool), "n_tokens": tokens, "n_known": known,
                     "base_score": base, "score": score})


def score(docs: DataFrame, model: DataFrame, totals: Totals) -> DataFrame:
    """Score each row of ``docs`` (id bigint, mark boolean, text).

    Returns id, mark, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (log10 probability under single-word
    counts, each plus one), score (the model's log10 probability) and
    perplexity. A null text is scored as an empty one.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(totals.buckets, size // HALVES // BUCKET_BYTES)
    spread = sorted((np.int64(w).view(np.uint64), n) for w, n in _frequent(model, totals, buckets).items())
    names, parts = np.array([w for w, _ in spread], np.uint64), np.array([n for _, n in spread], np.int64)
    known = model.mapInArrow(_send_model(buckets, names, parts, buckets == totals.buckets), _PACKED)
    folders = [fresh_dir(docs.sparkSession, "language-model-scores") for _ in range(HALVES)]
    # Written, so that the words sent are deleted before the rest is shuffled.
    with one_use_shuffles(docs.sparkSession):
        for half, folder in enumerate(folders):
            own = docs.where(F.pmod(F.xxhash64("id", "text"), F.lit(HALVES)) == half).select("id", "mark", "text")
            sent = own.mapInArrow(_send_words(buckets, names, parts, half), _PACKED).union(known)
            sent.groupBy("bucket").applyInArrow(_score(totals), _PACKED).write.parquet(folder)
    scored = docs.sparkSession.read.schema(_PACKED).parquet(*folders)
    unseen = (scored.where("kind = 'unseen'").union(totals.restaurants)
              .groupBy("bucket").applyInArrow(_score_unseen(totals), _PACKED))
    return (scored.where("kind <> 'unseen'").union(unseen).groupBy("chunk").applyInArrow(
        _gather, "id bigint, mark boolean, n_tokens bigint, n_known bigint, base_score double, score double")
            .select("id", "mark", "n_tokens", "n_known", F.lit(totals.tokens).cast("bigint").alias("train_tokens"),
                    "base_score", "score", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity")))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's score under a model learned from six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), held_out.alias("mark"), "text")
    return score(docs, *fit(docs.where("not mark"))).withColumnsRenamed({"id": "doc_id", "mark": "held_out"})
