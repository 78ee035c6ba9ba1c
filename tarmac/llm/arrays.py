"""NumPy views of Arrow text columns, shared by the text operators.

Everything here works on the UTF-8 bytes of many texts at once, in slices of
bounded size, so one very long text costs memory in proportion to itself and
short texts are processed together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

SLICE_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
# A fixed random 64-bit value per byte keeps polynomial hashes well spread.
_BYTE_VALUE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_WORD_VALUE = _BYTE_VALUE[_LOWER]
_BASE = 0x9E3779B97F4A7C15


@F.arrow_udf(BinaryType())
def packed_text(texts: pa.Array) -> pa.Array:
    """Texts compressed for a shuffle; a null text is empty. They are read where
    Arrow holds them, so a batch of texts is in memory once."""
    data, offsets = text_bytes(texts)
    packer = zstandard.ZstdCompressor(level=6)
    return pa.array([packer.compress(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base, modulo 2**64."""
    out = np.full(max(n, 1), _BASE, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offset at which each row starts;
    a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``size`` bytes each; a longer row is alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def word_starts(data: np.ndarray, characters: bool = False) -> np.ndarray:
    """Where a word starts. With ``characters``, each character of a script
    written without spaces (Chinese, Japanese, Thai, Lao, Burmese, Khmer) is a
    word of its own."""
    inside = ~_SPACE[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    if characters:
        lead = np.flatnonzero(data >= 0xE0)
        first, second = data[lead], data[np.minimum(lead + 1, len(data) - 1)]
        alone = ((first >= 0xE3) & (first <= 0xE9) | (first == 0xE0) & (second >= 0xB8) & (second <= 0xBB)
                 | (first == 0xE1) & np.isin(second, (0x80, 0x81, 0x82, 0x9E, 0x9F)) | (first == 0xF0) & (second >= 0xA0))
        lead = lead[alone]
        opens[lead] = True
        after = lead + np.where(data[lead] == 0xF0, 4, 3)
        after = after[after < len(data)]
        opens[after] = inside[after]
    return opens


def _piece_words(data: np.ndarray, starts: np.ndarray, characters: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, start positions and last two bytes of the words in ``data``; a
    word never crosses a position in ``starts``."""
    inside = ~_SPACE[data]
    opens = word_starts(data, characters)
    cuts = starts[starts < len(data)]
    opens[cuts] = inside[cuts]
    begin = np.flatnonzero(opens)
    if not len(begin):
        return np.zeros(0, np.uint64), begin, np.zeros(0, np.uint16)
    letters = np.flatnonzero(inside)
    first = np.flatnonzero(opens[letters])
    length = np.diff(first, append=len(letters))
    place = np.arange(len(letters)) - np.repeat(first, length)
    value = _WORD_VALUE[data[letters]] * powers(int(length.max()))[place]
    last = letters[first + length - 1]
    before = np.where(length > 1, _LOWER[data[last - 1]], 0).astype(np.uint16)
    return mix(np.add.reduceat(value, first)), begin, before << 8 | _LOWER[data[last]]


def word_hashes(data: np.ndarray, offsets: np.ndarray, characters: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of many texts, as hashes in order, how many each text has, and
    the last two bytes of each word as a number.

    Words are maximal runs of bytes other than space and 0x09 to 0x0D, with
    A to Z lower-cased; ``characters`` is that of ``word_starts``. Long texts
    are cut between words and read in pieces.
    """
    hashes, endings, counts = [], [], np.zeros(len(offsets) - 1, np.int64)
    for a, b in slices(offsets):
        at, end = int(offsets[a]), int(offsets[b])
        while at < end:
            stop = min(end, at + 2 * SLICE_BYTES)
            while stop < end and not _SPACE[data[stop]]:
                ahead = np.flatnonzero(_SPACE[data[stop:stop + SLICE_BYTES]])
                stop = min(end, stop + (int(ahead[0]) if len(ahead) else SLICE_BYTES))
            found, begin, ending = _piece_words(data[at:stop], np.maximum(offsets[a:b] - at, 0), characters)
            hashes.append(found)
            endings.append(ending)
            rows = np.searchsorted(offsets[a:b + 1], begin + at, side="right") - 1
            counts[a:b] += np.bincount(rows, minlength=b - a)
            at = stop
    if not hashes:
        return np.zeros(0, np.uint64), counts, np.zeros(0, np.uint16)
    return np.concatenate(hashes), counts, np.concatenate(endings)


def word_runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words."""
    runs = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for i in range(size):
        runs = runs * np.uint64(_BASE) + words[i:i + len(runs)]
    return mix(runs)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int, characters: bool = False) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    for a, b in slices(offsets, 8 * SLICE_BYTES):
        words, counts, _ = word_hashes(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], characters)
        runs = word_runs(words, size)
        ends = np.cumsum(counts)
        for end, n in zip(ends.tolist(), counts.tolist()):
            if n >= size:
                found = np.sort(runs[end - n:end - size + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            elif n:
                whole = np.uint64(n)
                for word in words[end - n:end]:
                    whole = mix(np.array([whole]) * np.uint64(_BASE) + word)[0]
                yield np.array([whole], np.uint64)
            else:
                yield np.zeros(0, np.uint64)
