"""Byte-level BPE encoding and decoding with a given vocabulary.

Texts are cut by the split pattern, and each distinct piece goes through the
``tokenizers`` BPE model once: its bytes are written as the printable
characters that byte-level vocabularies use, so a character of a token is a byte
of the text, and offsets follow from the tokens' lengths. Decoding looks an
id up in the reversed byte table; a character split over several tokens comes
out whole, because bytes are joined before they are read as UTF-8.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.arrays import slices, text_bytes
from tarmac.sources.tables import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SEGMENT_CHARS = 1 << 18
REMEMBERED_PIECES = 200_000
# Between two visible characters, a single space always starts a new piece.
_SAFE_CUT = regex.compile(r"(?<=\S) (?=\S)")


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte value: visible
    Latin-1 characters stand for themselves, the rest follow from U+0100."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(spare)) for b in range(256)]


def read_ranks(lines: list[str]) -> dict[bytes, int]:
    """Token bytes and ids from the lines of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, filter(None, lines))}


class PieceEncoder:
    """Encodes pieces of text, remembering the most common ones."""

    def __init__(self, ranks: dict[bytes, int]):
        from tokenizers import Tokenizer, models

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        alphabet = byte_alphabet()
        self.shown = {b: c for b, c in enumerate(alphabet)}
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths[list(ranks.values())] = [len(token) for token in ranks]
        written = {token: "".join(alphabet[b] for b in token) for token in ranks}
        merges = []
        for token in sorted(ranks, key=ranks.get):
            # Any two known tokens that join into this one may merge, at its rank.
            halves = [(token[:i], token[i:]) for i in range(1, len(token))
                      if token[:i] in ranks and token[i:] in ranks]
            merges += [(written[a], written[b])
                       for a, b in sorted(halves, key=lambda h: (ranks[h[0]], ranks[h[1]]))]
        self.model = Tokenizer(models.BPE(vocab={written[t]: r for t, r in ranks.items()},
                                          merges=merges, ignore_merges=True, cache_capacity=0))
        self.known: dict[str, tuple] = {}

    def learn(self, pieces: set[str]) -> None:
        """Encode the pieces not remembered yet. An entry holds the ids as
        32-bit numbers, the ids as text, and the decoded bytes."""
        new = [p for p in pieces if p not in self.known]
        if len(self.known) + len(new) > REMEMBERED_PIECES:
            self.known.clear()
            new = list(pieces)
        shown = [p.encode().decode("latin-1").translate(self.shown) for p in new]
        for piece, found in zip(new, self.model.encode_batch(shown, add_special_tokens=False)):
            ids = found.ids
            self.known[piece] = (np.array(ids, np.int32).tobytes(), ",".join(map(str, ids)),
                                 b"".join([self.token_bytes[i] for i in ids]))


def segments(text: str) -> Iterator[str]:
    """The text in order, cut only where pieces meet, so that a very long text
    is never held as tokens at once."""
    at = 0
    while len(text) - at > SEGMENT_CHARS:
        cut = _SAFE_CUT.search(text, at + SEGMENT_CHARS)
        if not cut:
            break
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


@lru_cache(maxsize=2)
def _encoder(lines: tuple[str, ...]) -> PieceEncoder:
    return PieceEncoder(read_ranks(list(lines)))


@lru_cache(maxsize=2)
def _token_bytes(lines: tuple[str, ...]) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(list(lines)).items()}


def _rank_lines(spark: SparkSession, rank_file: str | None):
    """The vocabulary, read once and sent to the executors. A vocabulary file
    has a fixed size whatever the corpus."""
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    with open(path, encoding="ascii") as lines:
        return spark.sparkContext.broadcast(tuple(lines.read().splitlines()))


def _lists(values: np.ndarray, stops: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.array(values))


def encode_batch(encoder: PieceEncoder, texts: pa.Array, offsets: bool) -> Iterator[pa.Array]:
    """Token ids and offsets of the texts, for some rows at a time, so that a
    task holds few of them besides the texts."""
    split = regex.compile(SPLIT_PATTERN)
    for a, b in slices(text_bytes(texts)[1]):
        found, counts = [], []
        for value in texts[a:b]:
            first = len(found)
            for part in segments(value.as_py() or ""):
                pieces = split.findall(part)
                encoder.learn(set(pieces))
                found.append(b"".join([encoder.known[p][0] for p in pieces]))
            counts.append(sum(map(len, found[first:])) // 4)
        ids, stops = np.frombuffer(b"".join(found), np.int32), np.cumsum([0, *counts])
        starts = np.zeros(0, np.int64)
        if offsets:
            ends = np.concatenate(([0], np.cumsum(encoder.lengths[ids])))
            starts = ends[:-1] - np.repeat(ends[stops[:-1]], counts)
        yield pa.StructArray.from_arrays([_lists(ids, stops), _lists(starts, stops * offsets)], ["token_ids", "token_offsets"])


def decode_batch(table: dict[int, bytes], lists: pa.Array) -> Iterator[pa.Array]:
    """The bytes of each list of ids, for some rows at a time."""
    stops, ids, known = np.asarray(lists.offsets), np.asarray(lists.values), np.asarray(lists.is_valid())
    for a, b in slices(stops.astype(np.int64) * 4):
        yield pa.array([b"".join([table[t] for t in ids[stops[i]:stops[i + 1]].tolist()]) if known[i] else b""
                        for i in range(a, b)], pa.binary())


def encode(docs: DataFrame, rank_file: str | None = None, text: str = "text", offsets: bool = True) -> DataFrame:
    """Add ``token_ids`` and, unless ``offsets`` is off, ``token_offsets`` (first
    byte of each token in the text) to every row. A null text encodes like an empty one, to no tokens;
    other columns, also of the same names, are replaced or kept as they are."""
    ranks = _rank_lines(docs.sparkSession, rank_file)

    @F.arrow_udf("token_ids array<int>, token_offsets array<bigint>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(ranks.value)
        for texts in batches:
            yield from encode_batch(encoder, texts, offsets)
        encoder.known.clear()

    new = ["token_ids", "token_offsets"][:1 + offsets]
    return (docs.withColumn("__tokens", run(F.col(text)))
            .withColumns({c: F.col(f"__tokens.{c}") for c in new}).drop("__tokens"))


def decode(docs: DataFrame, rank_file: str | None = None, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded`` (binary), the bytes that a row's token ids stand for. A
    null list decodes to no bytes; an id outside the vocabulary is an error."""
    ranks = _rank_lines(docs.sparkSession, rank_file)

    @F.arrow_udf("binary")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = _token_bytes(ranks.value)
        for lists in batches:
            yield from decode_batch(table, lists)

    return docs.withColumn("decoded", run(F.col(ids)))


def encode_digests(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   rank_file: str | None = None) -> DataFrame:
    """Per row the number of tokens, the SHA-256 of the ids written in decimal
    and joined by commas, and the SHA-256 of the bytes decoded from the ids.
    Digests grow with the text segment by segment, so memory stays bounded."""
    ranks = _rank_lines(docs.sparkSession, rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, split = _encoder(ranks.value), regex.compile(SPLIT_PATTERN)
        for batch in batches:
            counts, id_digests, byte_digests = [], [], []
            for value in batch.column(1):
                n, ids_seen, bytes_seen = 0, hashlib.sha256(), hashlib.sha256()
                for part in segments(value.as_py() or ""):
                    pieces = split.findall(part)
                    try:
                        found = [encoder.known[p] for p in pieces]
                    except KeyError:
                        encoder.learn(set(pieces))
                        found = [encoder.known[p] for p in pieces]
                    if found:
                        ids_seen.update(((",") * bool(n) + ",".join([f[1] for f in found])).encode())
                        bytes_seen.update(b"".join([f[2] for f in found]))
                        n += sum([len(f[0]) for f in found]) // 4
                counts.append(n)
                id_digests.append(ids_seen.hexdigest())
                byte_digests.append(bytes_seen.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(id_digests, pa.string()),
                 pa.array(byte_digests, pa.string())],
                names=[key, "n_tokens", "ids_sha256", "decoded_sha256"])
        encoder.known.clear()

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(
        run, f"`{key}` {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and round-trip digests of every document."""
    return encode_digests(read_table(spark, data_dir, "documents"))
