import hashlib
import os

import pyarrow as pa
import tiktoken
from made_up import documents, empty, texts

from tarmac.llm import bpe


def reference():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE), encoding="ascii") as f:
        ranks = bpe.read_ranks(f.read().splitlines())
    return tiktoken.Encoding("t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_and_bytes_match_tiktoken(spark):
    coder = reference()
    found = {r["doc_id"]: r for r in bpe.encode_digests(documents(spark)).collect()}
    for i, text in enumerate(texts()):
        ids = coder.encode_ordinary(text or "")
        assert found[i]["n_tokens"] == len(ids)
        assert found[i]["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert found[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_encode_then_decode_gives_the_text_and_offsets(spark):
    rows = bpe.decode(bpe.encode(documents(spark))).collect()
    for r in rows:
        raw = (r["text"] or "").encode()
        assert bytes(r["decoded"]) == raw
        assert len(r["token_offsets"]) == len(r["token_ids"])
        assert r["token_offsets"] == sorted(r["token_offsets"])


def test_long_texts_are_cut_where_pieces_meet(monkeypatch):
    monkeypatch.setattr(bpe, "SEGMENT_CHARS", 40)
    coder = reference()
    for text in filter(None, texts(7)):
        parts = list(bpe.segments(text))
        assert "".join(parts) == text
        assert sum((coder.encode_ordinary(p) for p in parts), []) == coder.encode_ordinary(text)


def test_a_batch_is_encoded_and_decoded_some_rows_at_a_time():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE), encoding="ascii") as f:
        ranks = bpe.read_ranks(f.read().splitlines())
    batch = pa.array([None, *["winter garden " * 5000] * 40, ""])
    parts = list(bpe.encode_batch(bpe.PieceEncoder(ranks), batch, offsets=True))
    assert len(parts) > 4 and max(p.nbytes for p in parts) < sum(p.nbytes for p in parts) / 4
    ids = pa.concat_arrays([p.field("token_ids") for p in parts])
    decoded = list(bpe.decode_batch({rank: token for token, rank in ranks.items()}, ids))
    assert len(decoded) > 1
    assert [t.decode() for p in decoded for t in p.to_pylist()] == [t or "" for t in batch.to_pylist()]


def test_empty_table(spark):
    assert bpe.encode_digests(empty(spark)).count() == 0
    assert bpe.decode(bpe.encode(empty(spark))).count() == 0
