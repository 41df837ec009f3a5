"""Encoding and storing tokens against the tokenizers library itself."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from roadsnap.llm import bpe, token_store

PARTS = ["a", "The", "tion", "ing", "é", "É", "ß", "İ", "ΑΣ", "ς", "Ж", "日", "本", "́", "1", "22", "'s", "'", "...", "!", "a$$", "_",
         "<|endoftext|>", "\U0001f600", "​", "\x1c", " ", " ", " ", "\n", "\t", "\xa0", "\x85", "　"]


@pytest.fixture(scope="module")
def spec():
    return bpe.read_spec()


@pytest.fixture(scope="module")
def library(spec):
    return Tokenizer.from_str(spec)


def _ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_random_texts_whole_and_joined(spec, library, monkeypatch):
    monkeypatch.setattr(bpe, "LEAF", 16)
    rnd, coder = random.Random(8), bpe.WordBpe(spec)
    unbroken = [p for p in PARTS if not p.isspace()]
    for k in range(3000):
        text = "".join(rnd.choices(PARTS if k % 3 else unbroken, k=rnd.choice([1, 4, 20, 150])))
        want = _ids(library, text)
        code = coder.encode([text])[0]
        assert np.frombuffer(code, "<u4").tolist() == want
        assert coder.decode(code) == library.decode(want, skip_special_tokens=False)
        at = rnd.randrange(1, len(text)) if len(text) > 1 else 0
        left, right = text[:at], text[at:]
        if left and right:
            cut = not (bpe.BLANKS.match(left[-1]) or bpe.BLANKS.match(right[0]))
            joined = bpe.join(coder.words(left), coder.words(right), coder.words, " ", cut)
            assert np.frombuffer(b"".join(joined.codes), "<u4").tolist() == want


def test_documents_in_pieces(spec, library, make_docs, odd_rows, monkeypatch):
    rows = [*odd_rows, (50, "日本語" * 20_000), (51, "ab, " * 30_000)]
    coded = bpe.encode_documents(make_docs(rows), spec)
    got = bpe.decode_documents(coded, spec).collect()
    want = Counter()
    for k, text in rows:
        ids = _ids(library, text)
        want[k, np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False)] += 1
    assert Counter((r.id, bytes(r.ids), r.decoded) for r in got) == want


def test_a_file_that_keeps_white_space_is_refused():
    with pytest.raises(ValueError, match="white space"):
        bpe.WordBpe(bpe.read_spec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


def test_stored_tokens(spark, spec, library, make_docs, odd_rows, tmp_path):
    path, docs = f"{tmp_path}/tokens", make_docs(odd_rows)
    token_store.write_tokens(docs, spec, path, end_id=2, metadata=["source", "n_chars"], partitions=3)
    stored = token_store.read_tokens(spark, path)
    rows = sorted(stored.collect(), key=lambda r: r.start)
    assert [r.id for r in rows] == sorted((k for k, _ in odd_rows), key=lambda k: (k is not None, k))
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    assert Counter((r.id, tuple(r.tokens)) for r in rows) == Counter((k, (*_ids(library, t), 2)) for k, t in odd_rows)
    sums = {r.start: r.ids_crc32 for r in token_store.with_checksum(stored).collect()}
    assert sums == {r.start: zlib.crc32(np.array(r.tokens, "<u4").tobytes()) for r in rows}
    file = next(f"{path}/{f}" for f in os.listdir(path) if f.endswith(".parquet"))
    columns = [pq.ParquetFile(file).metadata.row_group(0).column(k) for k in range(7)]
    encodings = {c.path_in_schema: c.encodings for c in columns}
    assert "DELTA_BINARY_PACKED" in encodings["id"] and "DELTA_BINARY_PACKED" in encodings["part_start"]
    assert any("DICTIONARY" in e for name, e in encodings.items() if name.startswith("tokens") for e in e)
    assert all(c.has_offset_index for c in columns)


def test_stored_tokens_of_nothing_and_clashing_metadata(spark, spec, make_docs, tmp_path):
    empty = make_docs([(1, "a")]).limit(0)
    token_store.write_tokens(empty, spec, f"{tmp_path}/none", end_id=2)
    assert token_store.read_tokens(spark, f"{tmp_path}/none").count() == 0
    with pytest.raises(ValueError, match="clash"):
        token_store.write_tokens(empty, spec, f"{tmp_path}/clash", end_id=2, metadata=["part"])
