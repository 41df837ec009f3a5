"""Byte-level encoding against the tiktoken library."""

import random
from collections import Counter

import numpy as np
import pytest
import tiktoken

from roadsnap.llm import merge_replay

PARTS = ["a", "b", "ab", "aa", "the", "ing", " ", "  ", "\n", "\t", "é", "ß", "日本", "́", "1", "²", "22", "'s", "'", "...", "==", "-",
         "\x1c", "\x85", "\xa0", "　", "​", "\U0001f600"]


@pytest.fixture(scope="module")
def coder():
    return merge_replay.MergeReplay(merge_replay.read_ranks())


@pytest.fixture(scope="module")
def library(coder):
    return tiktoken.Encoding("plain", pat_str=merge_replay.WORDS, mergeable_ranks=coder.rank, special_tokens={})


def _ids(code):
    return np.frombuffer(code, "<i4").tolist()


def test_random_texts(coder, library, monkeypatch):
    monkeypatch.setattr(merge_replay, "AT_ONCE", 50)
    monkeypatch.setattr(merge_replay, "REMEMBERED", 300)
    rnd = random.Random(5)
    texts = ["".join(rnd.choices(PARTS, k=rnd.choice([0, 1, 4, 30, 400]))) for _ in range(1500)]
    texts += ["ab" * 5_000, "=-" * 5_000, "".join(rnd.choices("abcde", k=5_000))]
    for text, code in zip(texts, coder.encode(texts)):
        assert _ids(code) == library.encode_ordinary(text)
        assert coder.decode(np.frombuffer(code, "<i4"))[0].tobytes() == text.encode()


def test_a_lower_rank_that_appears_late_comes_first():
    """Made-up ranks: merging `ab` brings up `aba`, which ranks lower."""
    tokens = [bytes([b]) for b in range(256)] + [b"aba", b"ab", b"abab"]
    lines = b"\n".join(merge_replay.base64.b64encode(t) + b" %d" % k for k, t in enumerate(tokens))
    coder = merge_replay.MergeReplay(lines)
    library = tiktoken.Encoding("made up", pat_str=merge_replay.WORDS, special_tokens={},
                                mergeable_ranks={t: k for k, t in enumerate(tokens)})
    for text in ["ab", "aba", "abab", "ababab", "abaabab", "babab ababa"]:
        assert _ids(coder.encode([text])[0]) == library.encode_ordinary(text)


def test_documents(library, make_docs, odd_rows):
    ranks = merge_replay.read_ranks()
    coded = merge_replay.encode_documents(make_docs(odd_rows), ranks)
    got = Counter((r.id, tuple(r.ids), bytes(r.decoded)) for r in merge_replay.decode_documents(coded, ranks).collect())
    assert got == Counter((k, tuple(library.encode_ordinary(t or "")), (t or "").encode()) for k, t in odd_rows)
    assert merge_replay.encode_documents(make_docs([(1, "a")]).limit(0), ranks).count() == 0
