"""Byte-level BPE of whole documents, by replaying merges over many words.

Words are not encoded one after the other. All words of a slice of documents
that are not known yet lie side by side as bytes, and an inverted index leads
from every rank to the places where its pair of tokens stands. The ranks are
then taken in ascending order: all places of a rank are merged, and only the
pairs to the left and right of a merged one enter the index anew. A word
that occurs a million times in a slice costs as much as one that occurs once.

Works with rank files: one token and its rank a line, the token in base64.
The rank doubles as the token id.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsnap.llm.bpe import slices

#: Contractions, words, numbers and punctuation with the blank before them, white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words whose codes a Python worker remembers.
REMEMBERED = 1_000_000
#: Words of a text that are looked up at once.
AT_ONCE = 100_000


def read_ranks(path: str | None = None) -> bytes:
    """Content of a rank file; by default byte_bpe_50k.tiktoken in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


class MergeReplay:
    """Encoder and decoder of one rank file."""

    def __init__(self, ranks: bytes, pattern: str = WORDS) -> None:
        self.pattern = regex.compile(pattern)
        rank = {base64.b64decode(token): int(r) for token, r in map(bytes.split, ranks.splitlines()) if token}
        self.rank = rank
        # All tokens side by side, for decoding.
        self.size = np.zeros(max(rank.values()) + 1, np.int64)
        self.size[list(rank.values())] = [len(token) for token in rank]
        self.start = np.cumsum(self.size) - self.size
        self.tokens = np.frombuffer(b"".join(sorted(rank, key=rank.get)), np.uint8)
        self.single = np.array([rank[bytes([b])] for b in range(256)])
        # Two neighbours merge if their bytes together are a token, however
        # that token is cut. A pair is one number: left times `base` plus right.
        self.base = len(self.size)
        self.merged = {
            rank[token[:cut]] * self.base + rank[token[cut:]]: r
            for token, r in rank.items()
            for cut in range(1, len(token))
            if token[:cut] in rank and token[cut:] in rank
        }
        self.first = np.full((256, 256), -1)
        for a in range(256):
            for b in range(256):
                self.first[a, b] = self.merged.get(int(self.single[a] * self.base + self.single[b]), -1)
        self.known: dict[str, bytes] = {}

    def replay(self, words: Sequence[bytes]) -> list[bytes]:
        """The token ids of non-empty words, as little-endian 32-bit integers."""
        text = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum([len(w) for w in words])
        # rank[i]: of the pair that begins at i; -1 if it doesn't merge, and
        # at the last token of a word.
        rank = np.full(len(text), -1)
        rank[:-1] = self.first[text[:-1], text[1:]]
        rank[ends - 1] = -1
        after = np.arange(1, len(text) + 1)
        after[ends - 1] = -1
        before = np.arange(-1, len(text) - 1)
        before[np.r_[0, ends[:-1]]] = -1
        places = np.flatnonzero(rank >= 0)
        places = places[np.argsort(rank[places], kind="stable")]
        ranks, starts = np.unique(rank[places], return_index=True)
        index = {r: p.tolist() for r, p in zip(ranks.tolist(), np.split(places, starts[1:]))}
        token, rank, after, before = self.single[text].tolist(), rank.tolist(), after.tolist(), before.tolist()
        merged, base, queue = self.merged.get, self.base, list(index)
        heapify(queue)
        while queue:
            now = heappop(queue)
            places, first = index.pop(now), now * base
            places.sort()
            for k, i in enumerate(places):
                if rank[i] != now:
                    continue  # a neighbour was merged away since
                gone, left, lowest = after[i], before[i], now
                right = after[i] = after[gone]
                token[i], token[gone], rank[gone] = now, -1, -1
                if right >= 0:
                    before[right] = i
                    new = rank[i] = merged(first + token[right], -1)
                    if new >= 0:
                        if new in index:
                            index[new].append(i)
                        else:
                            index[new] = [i]
                            heappush(queue, new)
                        if new < lowest:
                            lowest = new
                else:
                    rank[i] = -1
                if left >= 0:
                    new = rank[left] = merged(token[left] * base + now, -1)
                    if new >= 0:
                        if new in index:
                            index[new].append(left)
                        else:
                            index[new] = [left]
                            heappush(queue, new)
                        if new < lowest:
                            lowest = new
                if lowest < now:  # a token that can be cut in two ways: its turn is first
                    if k + 1 < len(places):
                        index[now] = places[k + 1 :]
                        heappush(queue, now)
                    break
        ids = np.array(token)
        alive = ids >= 0
        bounds = np.cumsum(alive)[ends - 1] * 4
        code = ids[alive].astype("<i4").tobytes()
        return [code[a:b] for a, b in zip([0, *bounds.tolist()], bounds.tolist())]

    def learn(self, words: set[str]) -> None:
        """Note the codes of words that are not known yet."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = list(words)
        spelled = [w.encode() for w in new]
        whole = [self.rank.get(s) for s in spelled]  # a word that is a token stays whole
        self.known.update((w, r.to_bytes(4, "little")) for w, r in zip(new, whole) if r is not None)
        if rest := [(w, s) for w, s, r in zip(new, spelled, whole) if r is None]:
            words, spelled = zip(*rest)
            self.known.update(zip(words, self.replay(spelled)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of whole texts, as little-endian 32-bit integers."""
        codes, waiting, size = [b""] * len(texts), [], 0

        def settle() -> None:
            self.learn({w for _, words in waiting for w in words})
            for k, words in waiting:
                codes[k] += b"".join(map(self.known.__getitem__, words))
            waiting.clear()

        for k, text in enumerate(texts):
            found = (m[0] for m in self.pattern.finditer(text)) if len(text) > AT_ONCE else iter(self.pattern.findall(text))
            while words := list(islice(found, AT_ONCE)):
                waiting.append((k, words))
                size += len(words)
                if size >= REMEMBERED // 4:
                    settle()
                    size = 0
        settle()
        return codes

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that token ids stand for, and where those of each end."""
        size = self.size[ids]
        ends = np.cumsum(size)
        source = np.repeat(self.start[ids] - ends + size, size) + np.arange(size.sum())
        return self.tokens[source], ends


_loaded: dict[int, MergeReplay] = {}


def load(ranks: bytes) -> MergeReplay:
    """The encoder of a rank file's content; a worker keeps the last."""
    if (key := hash(ranks)) not in _loaded:
        _loaded.clear()
        _loaded[key] = MergeReplay(ranks)
    return _loaded[key]


def encode_documents(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text: one row (id, ids) per input row, in any order.

    Null and empty texts have no ids. Repeated rows come back as often as they
    stood there; an id may be null or repeat, and other columns play no part.
    """
    rows = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load(ranks)
        for batch in slices(batches, 4 << 20):
            codes = coder.encode(batch.column("text").to_pylist())
            bounds = np.cumsum([0, *(len(c) // 4 for c in codes)])
            ids = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(codes), "<i4")))
            yield pa.RecordBatch.from_arrays([batch.column("id"), ids], ["id", "ids"])

    return rows.mapInArrow(encode, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>")


def decode_documents(coded: DataFrame, ranks: bytes) -> DataFrame:
    """Turn rows (id, ids) back into bytes: id, ids, decoded."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load(ranks)
        for batch in slices(batches):
            lists = batch.column("ids")
            bounds = lists.offsets.to_numpy()
            text, ends = coder.decode(lists.values.to_numpy(zero_copy_only=False)[bounds[0] : bounds[-1]])
            bounds = np.r_[0, ends][bounds - bounds[0]].astype(np.int32)
            texts = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(bounds), pa.py_buffer(text)])
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], ["id", "ids", "decoded"])

    coded = coded.select("id", "ids")
    return coded.mapInArrow(decode, f"id {coded.schema['id'].dataType.simpleString()}, ids array<int>, decoded binary")
