"""Counts over whole texts that the quality operators work with."""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SYMBOLS = b"#*$%&|<>"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = b"!?"
DIGITS = b"0123456789"
BLANKS = b" \t\n\x0b\x0c\r"
#: The later bytes of a character in UTF-8; without them, bytes count characters.
LATER = bytes(range(0x80, 0xC0))
#: Words in the windows that tell repeated passages of a text.
WINDOW = 5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_upper", "n_marks", "n_digits", "n_lines", "n_dup_lines",
          "n_distinct", "n_stutters", "n_repeat_words")


def repeated_words(words: list[bytes], width: int = WINDOW) -> int:
    """Words covered by `width`-word windows that occur twice or more."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    number: dict[bytes, int] = {}
    codes = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    # Windows get exact numbers step by step: those of the first k words, then
    # of the next one as well, each pair numbered anew.
    ids = codes[:n]
    for k in range(1, width):
        _, ids = np.unique(ids * len(number) + codes[k : k + n], return_inverse=True)
    found = np.bincount(ids)[ids] > 1
    cover = np.zeros(len(words) + 1, np.int64)
    cover[:n] += found
    cover[width : width + n] -= found
    return int(np.count_nonzero(np.cumsum(cover)[:-1]))


def count(text: bytes | None, repeats: bool = True) -> tuple[int, ...]:
    """COUNTS of one text in UTF-8; null counts as empty. Without `repeats`,
    the last of them stays 0."""
    text = text or b""
    words = text.split()
    without = lambda chars: len(text) - len(text.translate(None, chars))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, BLANKS + LATER)),
        without(SYMBOLS),
        without(UPPER),
        without(MARKS),
        without(DIGITS),
        len(lines),
        len(lines) - len(set(lines)),
        len(set(words)),
        sum(map(eq, words, words[1:])),
        repeated_words(words) if repeats else 0,
    )


def text_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", others: tuple[str, ...] = (),
                repeats: bool = True) -> DataFrame:
    """COUNTS for every row of `docs`: id, the columns `others`, then the counts."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([count(t.as_py(), repeats) for t in batch.column("text")], np.int64).reshape(-1, len(COUNTS))
            kept = batch.columns[:-1]
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, found.T.copy())], [*batch.schema.names[:-1], *COUNTS])

    rows = docs.select(
        docs[id_col].alias("id"), *[docs[c] for c in others], docs[text_col].cast("binary").alias("text")
    )
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1])
    return rows.mapInArrow(add, f"{kept}, " + ", ".join(f"{c} long" for c in COUNTS))
