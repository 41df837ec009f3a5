"""Byte-pair encoding of whole documents, with a public tokenizer file.

Long text is not encoded from end to end. It is cut in halves, wherever the
middle falls, until the pieces are short; the pieces are encoded by different
tasks, and joined again two by two. At a join the code is uncertain only near
the cut. A window around it is encoded anew and grows until its first and
last piece come out just as the two sides have them; then everything beyond
the window holds as it is. For the tokens of one unbroken word this is exact
too: a token sequence is the encoding of its text if every two neighbours are
the encoding of theirs, and each pair lies in the window or in one side.

Files must drop white space before they split into words, so that words can
be encoded one by one; others are refused.
"""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

#: Characters of text that one task encodes as one piece.
PIECE = 1 << 15
#: Symbols of an unbroken word that are encoded at once.
LEAF = 256
#: Words whose codes a Python worker remembers.
REMEMBERED = 800_000
#: Four control characters that Python, unlike tokenizers, takes for white space.
CONTROLS = "\x1c\x1d\x1e\x1f"
#: ASCII punctuation but for the apostrophe, which some files join to letters.
MARKS = string.punctuation.replace("'", "")
#: Latin, Greek and Cyrillic letters that NFC keeps, then punctuation. Capital
#: sigma is left out: its lower case depends on what follows.
SIMPLE = re.compile(f"[A-Za-zß-öø-ÿÀ-ÖØ-ÞΑ-Ρα-ωА-яёЁ]{{1,64}}[{re.escape(MARKS)}]{{,64}}")
BLANKS = re.compile(r"[^\S\x1c-\x1f]+")


def split(text: str) -> list[str]:
    """The words of a text: what white space, as tokenizers has it, separates."""
    if any(c in text for c in CONTROLS):
        return [w for w in BLANKS.split(text) if w]
    return text.split()


class Coded(NamedTuple):
    """Consecutive parts of a text and the code of each."""

    parts: list[str]
    codes: list[bytes]


def join(left: Coded, right: Coded, encode: Callable[[str, bool], Coded], gap: str, cut: bool) -> Coded:
    """The code of two neighbouring texts, from theirs.

    `gap` stands between parts; `cut` says that none stands between the two
    texts. encode(text, at_end) codes a window; at_end: it reaches the end of
    `right`.
    """
    k = 1
    while left.parts and right.parts:
        before, after = left.parts[-k:], right.parts[:k]
        window = gap.join(before) + ("" if cut else gap) + gap.join(after)
        new = encode(window, k >= len(right.parts))
        agrees = (k >= len(left.parts) or (new.parts[0], new.codes[0]) == (before[0], left.codes[-k])) and (
            k >= len(right.parts) or (new.parts[-1], new.codes[-1]) == (after[-1], right.codes[k - 1])
        )
        if agrees:
            return Coded(left.parts[:-k] + new.parts + right.parts[k:], left.codes[:-k] + new.codes + right.codes[k:])
        k *= 2
    return Coded(left.parts + right.parts, left.codes + right.codes)


class WordBpe(dict):
    """Encoder and decoder of one tokenizer file; as a dict, codes by word.

    A code is the token ids as little-endian unsigned 32-bit integers.
    """

    def __init__(self, spec: str) -> None:
        super().__init__()
        self.full = Tokenizer.from_str(spec)
        self.full.no_padding()
        self.full.no_truncation()
        parsed = json.loads(spec)
        self.suffix = parsed["model"].get("end_of_word_suffix") or ""
        self.parts = {"vocab": parsed["model"]["vocab"], "merges": [tuple(m) for m in parsed["model"]["merges"]]}
        self.special = [t["content"] for t in parsed["added_tokens"]]
        self.token = {i: t for t, i in self.full.get_vocab(with_added_tokens=True).items()}
        a, b, both = (self.full.encode(t, add_special_tokens=False).ids for t in ("one", "two", " one \n two\t"))
        if a + b != both:
            raise ValueError("the tokenizer file keeps white space; words can't be encoded one by one")
        # Most words are letters, perhaps with punctuation behind. If the
        # file's own steps only part the two and lower the case, which this
        # probe tells, the letters are encoded many words at a time without
        # them. A word then ends with the first token that ends a word.
        steps = self.full.pre_tokenizer.pre_tokenize_str(self.full.normalizer.normalize_str("Az" + MARKS)) if (
            self.full.normalizer and self.full.pre_tokenizer) else []
        self.plain = None
        if self.suffix and [part for part, _ in steps] == ["az", MARKS]:
            # Each word comes once, so the model needs no memory of its own.
            self.plain = Tokenizer(BPE(**self.parts, end_of_word_suffix=self.suffix, cache_capacity=0))
            self.plain.pre_tokenizer = Sequence(
                [WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
            self.ends = np.zeros(max(self.token) + 1, bool)
            self.ends[[i for i, t in self.token.items() if t.endswith(self.suffix)]] = True

    @cached_property
    def inner(self) -> BPE:
        """The model for text within a word."""
        return BPE(**self.parts)

    def __missing__(self, word: str) -> bytes:
        if len(word) <= LEAF or any(t in word for t in self.special):
            code = self[word] = np.array(self.full.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
            return code
        plain = self.full.normalizer.normalize_str(word) if self.full.normalizer else word
        parts = self.full.pre_tokenizer.pre_tokenize_str(plain)
        return b"".join(c for part, _ in parts for c in self.unbroken(part, True).codes)

    def learn(self, new: set[str]) -> None:
        """Note the codes of new words, but for very long ones."""
        if len(self) + len(new) > REMEMBERED:
            self.clear()
        if self.plain and (simple := list(filter(SIMPLE.fullmatch, new))):
            bare = [w.rstrip(MARKS) for w in simple]
            letters = " ".join(bare).lower().split(" ")
            if unknown := [w for w in set(letters) if w not in self]:
                texts = [" ".join(unknown[k : k + 500]) for k in range(0, len(unknown), 500)]
                coded = self.plain.encode_batch_fast(texts, add_special_tokens=False)
                ids = np.concatenate([np.array(c.ids, "<u4") for c in coded])
                ends, code = ((np.flatnonzero(self.ends[ids]) + 1) * 4).tolist(), ids.tobytes()
                self.update(zip(unknown, [code[a:b] for a, b in zip([0, *ends], ends)], strict=True))
            tails = [w[len(b) :] for w, b in zip(simple, bare)]
            self.update(zip(simple, [self[a] + self[b] if b else self[a] for a, b in zip(letters, tails)]))
        for word in new:
            if word not in self:
                self[word]  # noted when missing, unless it is very long

    def unbroken(self, symbols: str, at_end: bool) -> Coded:
        """Tokens of (a part of) one word; at_end: the word ends with it."""
        if len(symbols) > LEAF:
            half = len(symbols) // 2
            left, right = self.unbroken(symbols[:half], False), self.unbroken(symbols[half:], at_end)
            return join(left, right, lambda s, last: self._tokens(s, at_end and last), "", True)
        return self._tokens(symbols, at_end)

    def _tokens(self, symbols: str, at_end: bool) -> Coded:
        found = (self.full.model if at_end else self.inner).tokenize(symbols)
        parts = [t.value for t in found]
        if at_end and parts:
            parts[-1] = parts[-1].removesuffix(self.suffix)
        return Coded(parts, [t.id.to_bytes(4, "little") for t in found])

    def codes(self, words: list[str]) -> list[bytes]:
        """The code of each word; those not known yet are encoded together."""
        found = list(map(self.get, words))
        if None in found:
            self.learn({w for w, c in zip(words, found) if c is None})
            found = [self[w] if c is None else c for w, c in zip(words, found)]
        return found

    def words(self, text: str, at_end: bool = True) -> Coded:
        """The words of a text and their codes."""
        parts = split(text)
        return Coded(parts, self.codes(parts))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The codes of whole texts.

        A few texts at a time, so that their words stay in the CPU's cache.
        """
        found = []
        for at in range(0, len(texts), 8):
            words = [split(t) for t in texts[at : at + 8]]
            codes = iter(self.codes(list(chain.from_iterable(words))))
            found += [b"".join(islice(codes, len(w))) for w in words]
        return found

    def decode(self, ids: bytes) -> str:
        """The text of token ids, special tokens included."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        if self.full.decoder is not None:
            return self.full.decode(numbers, skip_special_tokens=False)
        return " ".join([self.token[i] for i in numbers])


_loaded: dict[int, WordBpe] = {}


def load(spec: str) -> WordBpe:
    """The encoder of a tokenizer file's content; a worker keeps the last."""
    if (key := hash(spec)) not in _loaded:
        _loaded.clear()
        _loaded[key] = WordBpe(spec)
    return _loaded[key]


def read_spec(path: str | None = None) -> str:
    """Content of a tokenizer file; by default word_bpe_49k.json in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def slices(batches: Iterator[pa.RecordBatch], size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `size` bytes, so that results don't
    pile up."""
    for batch in batches:
        rows = max(1, size * batch.num_rows // max(1, batch.nbytes))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def encode_documents(docs: DataFrame, spec: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text: one row (id, ids) per input row.

    ids holds the token ids as little-endian unsigned 32-bit integers. Null
    and blank texts have no tokens. Texts longer than PIECE characters are
    encoded in pieces by different tasks; repeated rows come back as often as
    they stood there.
    """
    rows = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(spec)
        for batch in slices(batches):
            ids = pa.array(bpe.encode(batch.column("text").to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), ids], ["id", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 0):
            text = batch.column("text")[0].as_py()
            parts = [text]
            while max(map(len, parts)) > PIECE:
                parts = [half for p in parts for half in (p[: len(p) // 2], p[len(p) // 2 :])]
            same = [c.take(pa.array([0] * len(parts))) for c in batch.columns[:-1]]
            numbers = pa.array(range(len(parts)), pa.int32())
            yield pa.RecordBatch.from_arrays([*same, numbers, pa.array(parts)], ["id", "key", "copies", "part", "text"])

    def encode_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(spec)
        for batch in slices(batches):
            codes = [bpe.words(t).codes for t in batch.column("text").to_pylist()]
            names = [*batch.schema.names, "codes"]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.list_(pa.binary()))], names)

    def join_parts(table: pa.Table) -> pa.Table:
        bpe, table = load(spec), table.sort_by("part")
        texts = table.column("text").to_pylist()
        level = [Coded(split(t), c) for t, c in zip(texts, table.column("codes").to_pylist())]
        cuts = [not (BLANKS.match(a[-1]) or BLANKS.match(b[0])) for a, b in zip(texts, texts[1:])]
        while len(level) > 1:
            level = [join(a, b, bpe.words, " ", c) for a, b, c in zip(level[::2], level[1::2], cuts[::2])]
            cuts = cuts[1::2]
        return table.slice(0, 1).select(["id", "copies"]).append_column("ids", pa.array([b"".join(level[0].codes)]))

    short = rows.filter(F.length("text") <= PIECE).mapInArrow(whole, f"id {kind}, ids binary")
    long = rows.filter(F.length("text") > PIECE).groupBy("id", "text").agg(F.count("*").alias("copies"))
    long = long.select("id", F.sha2("text", 256).alias("key"), "copies", "text")
    schema = f"id {kind}, key string, copies long, part int, text string"
    coded = long.mapInArrow(cut, schema).repartition("key", "part").mapInArrow(encode_parts, f"{schema}, codes array<binary>")
    joined = coded.groupBy("id", "key").applyInArrow(join_parts, f"id {kind}, copies long, ids binary")
    return short.union(joined.select("id", "ids", F.explode(F.sequence(F.lit(1), "copies"))).select("id", "ids"))


def decode_documents(coded: DataFrame, spec: str) -> DataFrame:
    """Turn rows (id, ids) back into text: id, ids, decoded."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(spec)
        for batch in slices(batches):
            texts = pa.array([bpe.decode(i) for i in batch.column("ids").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    coded = coded.select("id", "ids")
    return coded.mapInArrow(add, f"id {coded.schema['id'].dataType.simpleString()}, ids binary, decoded string")
