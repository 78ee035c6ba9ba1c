"""Packing documents into sequences of equal length by cutting-stock patterns.

Every document is encoded and cut into whole sequences and a remainder. How
often each remainder length occurs is a short histogram whatever the corpus,
and deciding which lengths share a sequence is a cutting-stock problem on it: a
linear program over patterns (lengths that together fill a sequence), solved by
column generation, in which a knapsack recursion finds the best new pattern
from the current prices. Solutions are rounded down, and the few remainders left
over form one last pattern.

Documents then find their own place: the histogram's patterns give each length
its slots in order, and a document takes the one of its rank among the documents
of its length. Patterns that don't fill a sequence are laid end to end and cut
at its length, so that nothing is padded.
"""

from __future__ import annotations

import json
import math
import os
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.bpe import SPLIT_PATTERN, byte_alphabet, segments
from tarmac.session import fresh_dir
from tarmac.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
SEQUENCE = 1024
END_ID = 0
ENOUGH = 0.01
_LONG_SPACE = regex.compile(r"\s{1000}")


class TokenEncoder:
    """Token ids by a byte-level vocabulary file of the tokenizers library."""

    def __init__(self, vocabulary: str):
        import tiktoken

        self.vocabulary = vocabulary
        model = json.loads(vocabulary)
        value = {c: b for b, c in enumerate(byte_alphabet())}
        special = {t["content"] for t in model["added_tokens"]}
        ranks = {bytes(value[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
        # The same merges in the same order, several times as fast.
        self.fast = tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def slow(self):
        """The library's own encoder, for text that the fast one can't split."""
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = Tokenizer.from_str(self.vocabulary)
        encoder.encode_special_tokens = True
        return encoder

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text and the end id. Special tokens in it are plain text."""
        found = [self.slow.encode(part, add_special_tokens=False).ids if _LONG_SPACE.search(part)
                 else self.fast.encode_ordinary(part) for part in segments(text)]
        return np.array([i for ids in found for i in ids] + [END_ID], "<u4")


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> TokenEncoder:
    return TokenEncoder(vocabulary)


def _best_fill(lengths: np.ndarray, prices: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For every total up to ``size``, the highest sum of prices of lengths that
    add up to exactly it, and the last length used."""
    worth, last = np.full(size + 1, -np.inf), np.full(size + 1, -1)
    worth[0] = 0
    usable = np.searchsorted(lengths, np.arange(size + 1), side="right")
    for total in range(1, size + 1):
        n = usable[total]
        if n:
            sums = worth[total - lengths[:n]] + prices[:n]
            best = sums.argmax()
            if sums[best] > -np.inf:
                worth[total], last[total] = sums[best], best
    return worth, last


def _patterns(lengths: np.ndarray, last: np.ndarray, size: int) -> np.ndarray:
    """For each length, the pattern that has it and fills the rest of a
    sequence best."""
    found = np.eye(len(lengths))
    for row, left in zip(found, (size - lengths).tolist()):
        while left > 0 and last[left] >= 0:
            row[last[left]] += 1
            left -= int(lengths[last[left]])
        row *= left == 0
    return found


def fill_patterns(lengths: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns as columns (how many of each length) and how often each is used.

    The linear program keeps the space that patterns leave empty small. Prices
    are the dual values of the lengths.
    It starts with each length beside the one that completes it, and with
    sequences of one length for what is left. It stops when no pattern improves
    the solution, when the empty space is below one percent, or after one step
    per length: what stays empty is cut away later, so it only costs some cuts.
    """
    n = len(lengths)
    per = size // lengths
    # Slightly uneven counts keep the steps from standing still.
    demand = counts * (1 + 1e-6 * np.random.default_rng(n).random(n))
    columns, inverse = np.diag(per).astype(float), np.diag(1 / per)
    at = np.minimum(np.searchsorted(lengths, size - lengths), n - 1)
    for i in np.flatnonzero((lengths[at] == size - lengths) & (at != np.arange(n))).tolist():
        if demand[i] < demand[at[i]]:
            columns[:, i], inverse[i, i] = 0, 1
            columns[[i, at[i]], i] = 1
            inverse[at[i], i] = -1 / per[at[i]]
    waste = size - lengths @ columns
    used, steps = inverse @ demand, 0
    while waste @ used > ENOUGH * float(lengths @ counts) and steps < n:
        worth, last = _best_fill(lengths, waste @ inverse, size)
        pool = _patterns(lengths, last, size)
        gain, improved = pool @ (waste @ inverse), False
        for _ in range(n // 4 + 8):
            best = int(gain.argmax())
            if gain[best] <= 1e-7:
                break
            change = inverse @ pool[best]
            ratio = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
            out = int(ratio.argmin())
            amount = ratio[out]
            used = np.maximum(used - amount * change, 0)
            used[out], waste[out], columns[:, out] = amount, 0, pool[best]
            row = inverse[out] / change[out]
            rows = np.flatnonzero(np.abs(change) > 1e-12)
            inverse[rows] -= np.outer(change[rows], row)
            inverse[out] = row
            gain -= gain[best] * (pool @ row)
            steps, improved = steps + 1, True
        if not improved:
            break
    return columns.astype(np.int64), used


@dataclass
class Plan:
    """Where the documents of each remainder length go.

    Runs are patterns laid end to end. For every length, ``slots`` has the rank
    from which a run takes its documents, how many one copy of the pattern takes,
    the run, and where in a copy they start. A run has the length of a copy, its
    whole length and the number of its first sequence.
    """
    size: int
    slots: dict[int, np.ndarray]
    runs: list[tuple[int, int, int]]
    sequences: int

    def place(self, length: int, rank: int) -> Iterator[tuple[int, int, int, int]]:
        """Pieces of a remainder: start, length, sequence and offset there."""
        slots = self.slots[length]
        first, per, run, inside = slots[np.searchsorted(slots[:, 0], rank, side="right") - 1].tolist()
        (copy_size, whole, sequence), size = self.runs[run], self.size
        at = (rank - first) // per * copy_size + inside + (rank - first) % per * length
        done, full = 0, whole // size * size
        while done < length:
            if at < full:
                begin, end, number = at // size * size, at // size * size + size, sequence + at // size
            else:
                # The end of a run is split into powers of two, which need no padding.
                begin, number, left = full, sequence + full // size, whole - full
                while at >= begin + (1 << left.bit_length() - 1):
                    step = 1 << left.bit_length() - 1
                    begin, left, number = begin + step, left - step, number + 1
                end = begin + (1 << left.bit_length() - 1)
            part = min(length - done, end - at)
            yield done, part, number, at - begin
            done, at = done + part, at + part


def plan_sequences(counts: dict[int, int], size: int = SEQUENCE) -> Plan:
    """A place for every remainder of a histogram (length below ``size``: count)."""
    lengths = np.array(sorted(k for k, n in counts.items() if n), np.int64)
    if not len(lengths):
        return Plan(size, {}, [], 0)
    left = np.array([counts[k] for k in lengths.tolist()], np.int64)
    columns, used = fill_patterns(lengths, left, size)
    chosen = []
    for pattern, copies in sorted(zip(columns.T.tolist(), np.floor(used + 1e-6).astype(np.int64).tolist()), reverse=True):
        pattern = np.array(pattern)
        copies = min([copies] + (left[pattern > 0] // pattern[pattern > 0]).tolist())
        # As many copies as fill whole sequences when laid end to end.
        copies -= copies % (size // math.gcd(int(pattern @ lengths), size))
        if copies:
            chosen.append((pattern, copies))
            left = left - copies * pattern
    if left.any():
        chosen.append((left, 1))
    slots: dict[int, list] = {k: [] for k in lengths.tolist()}
    taken, runs, sequences = np.zeros(len(lengths), np.int64), [], 0
    for pattern, copies in chosen:
        total = int(pattern @ lengths)
        inside = np.cumsum(pattern * lengths) - pattern * lengths
        for i in np.flatnonzero(pattern).tolist():
            slots[int(lengths[i])].append((taken[i], pattern[i], len(runs), inside[i]))
        taken += copies * pattern
        runs.append((total, total * copies, sequences))
        sequences += total * copies // size + (total * copies % size).bit_count()
    return Plan(size, {k: np.array(v, np.int64) for k, v in slots.items()}, runs, sequences)


def _plan(size: int):
    """The plan from all rows of the histogram, of which there are fewer than ``size``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {k: n for batch in batches for k, n in zip(*(c.to_pylist() for c in batch.columns))}
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(vars(plan_sequences(counts, size)))], pa.binary())], names=["plan"])
    return run


def _encode(vocabulary, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = _encoder(vocabulary.value), TaskContext.get().partitionId()
        seen, wholes = np.zeros(size, np.int64), 0
        for batch in batches:
            ids, rest, rank, first = [], [], [], []
            for text in batch.column(1):
                own = encoder.encode(text.as_py() or "")
                ids.append(own.tobytes())
                rest.append(len(own) % size)
                rank.append(seen[rest[-1]])
                first.append((task << 32) + wholes)
                seen[rest[-1]] += 1
                wholes += len(own) // size
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()), pa.array([task] * len(ids), pa.int32()),
                 pa.array(rest, pa.int32()), pa.array(rank, pa.int64()), pa.array(first, pa.int64())],
                names=["id", "ids", "task", "rest", "rank", "first"])
    return run


def _cut(plan, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = Plan(**pickle.loads(plan.value))
        for batch in batches:
            rows, out = [], []
            for i, (ids, rest, rank, first) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("ids", "rest", "rank", "first")))):
                n = len(ids) // 4
                pieces = [(k * size, size, places.sequences + first + k, 0) for k in range(n // size)]
                if rest:
                    pieces += [(n - rest + at, *piece) for at, *piece in places.place(rest, rank)]
                rows += [i] * len(pieces)
                out += [(n, *piece, ids[4 * piece[0]:4 * (piece[0] + piece[1])]) for piece in pieces]
            columns = list(zip(*out)) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows, pa.int64())), *(pa.array(c, pa.int64()) for c in columns[:5]),
                 pa.array(columns[5], pa.binary())], names=["id", "doc_tokens", "start", "length", "sequence_id", "offset", "ids"])
    return run


def pack(docs: DataFrame, vocabulary_file: str | None = None, key: str = "doc_id", text: str = "text",
         size: int = SEQUENCE) -> DataFrame:
    """Cut the token ids of all texts into pieces that fill sequences.

    Returns a row per piece: ``key``, start (ids of the document before it),
    length, ids (32-bit little-endian numbers), doc_tokens, sequence_id and
    offset, the place in that sequence. Pieces of a sequence follow each other
    without gaps. Sequences have ``size`` ids, or a smaller power of two.

    Each document ends with id 0, so a null or empty text is that id alone. Rows
    with equal keys, also null ones, are documents of their own. Texts of any
    length are encoded whole. Other columns are left out; no rows give no pieces.
    """
    spark = docs.sparkSession
    with open(vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    folder, kind = fresh_dir(spark, "packing"), docs.schema[key].dataType.simpleString()
    docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(
        _encode(vocabulary, size), f"id {kind}, ids binary, task int, rest int, rank bigint, first bigint").write.parquet(f"{folder}/ids")
    encoded = spark.read.parquet(f"{folder}/ids")
    # Ranks within a task become ranks among all documents of the same length.
    earlier = Window.partitionBy("rest").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    encoded.groupBy("task", "rest").agg(F.count("*").alias("n")).withColumn(
        "before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).write.parquet(f"{folder}/ranks")
    ranks = spark.read.parquet(f"{folder}/ranks")
    histogram = ranks.where("rest > 0").groupBy("rest").agg(F.sum("n").alias("n")).repartition(1)
    planned = histogram.mapInArrow(_plan(size), "plan binary").first()
    plan = spark.sparkContext.broadcast(bytes(planned["plan"]) if planned else pickle.dumps(vars(plan_sequences({}, size))))
    placed = encoded.join(ranks.drop("n"), ["task", "rest"]).select("id", "ids", "rest", (F.col("rank") + F.col("before")).alias("rank"), "first")
    return placed.mapInArrow(_cut(plan, size), f"id {kind}, doc_tokens bigint, start bigint, length bigint, "
                             "sequence_id bigint, offset bigint, ids binary").withColumnRenamed("id", key)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 1024 ids, each piece with a checksum."""
    return pack(read_table(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
