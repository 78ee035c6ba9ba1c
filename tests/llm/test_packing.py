"""Packed sequences hold every token once, and padding stays small."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tarmac.llm.packing import TokenEncoder, pack, plan_sequences


def _padding(sequences: dict, size: int) -> int:
    """Check that pieces follow each other without gaps; ids missing to fill up."""
    padding = 0
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= size
        padding += 0 if at & (at - 1) == 0 else size - at
    return padding


@pytest.mark.parametrize("kind", ["one", "equal", "even", "short"])
def test_plan_places_every_remainder_without_padding(kind):
    rng = np.random.default_rng(3)
    lengths = {"one": [61], "equal": [40] * 500 + [9], "even": rng.integers(1, 64, 3000).tolist(),
               "short": np.minimum(63, rng.geometric(0.2, 3000)).tolist()}[kind]
    plan, ranks, sequences = plan_sequences(Counter(lengths), 64), Counter(), defaultdict(list)
    for length in lengths:
        at = 0
        for start, part, sequence, offset in plan.place(length, ranks[length]):
            assert start == at
            at += part
            sequences[sequence].append((offset, part))
        assert at == length
        ranks[length] += 1
    assert _padding(sequences, 64) == 0 and len(sequences) <= sum(lengths) // 64 + 6


def test_pieces_hold_all_ids(spark):
    from tokenizers import Tokenizer

    # Made-up texts: null, empty, repeated rows and keys, a special token, long runs of space, a very long one.
    texts = [None, "", "a", "a", "Größe <|endoftext|> 12345", " " * 5000 + "x", "\n \n" * 900, "word " * 40_000, "日本語のテキスト" * 300]
    texts += [f"text number {i} " * (i % 90) for i in range(400)]
    rows = [(None if i % 50 == 0 else i // 2, t, "extra") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string").repartition(5)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    expected = Counter((key, zlib.crc32(np.array(plain.encode(text or "", add_special_tokens=False).ids + [0], "<u4").tobytes()))
                       for key, text, _ in rows)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack(docs, path).collect():
        assert len(r.ids) == 4 * r.length > 0
        pieces[r.doc_id, r.doc_tokens].append((r.start, r.length, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert _padding(sequences, 1024) == 0
    assert sum(n for own in pieces.values() for _, n, _ in own) == sum(n * size for (_, size), n in Counter(
        (key, len(plain.encode(text or "", add_special_tokens=False).ids) + 1) for key, text, _ in rows).items())
    # Where a key and size stand for one document, its pieces join into its ids.
    for (key, size), own in pieces.items():
        if sum(n for _, n, _ in own) == size:
            assert (key, zlib.crc32(b"".join(ids for *_, ids in sorted(own)))) in expected
    assert pack(docs.limit(0), path).collect() == []


def test_encoder_agrees_with_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = TokenEncoder(file.read())
    for text in ("It's 3 o'clock,  isn't it?\r\n\t", " é́\x00😀😀 x", "<|endoftext|>", "ab" * 3000):
        assert encoder.encode(text).tolist() == encoder.slow.encode(text, add_special_tokens=False).ids + [0]
