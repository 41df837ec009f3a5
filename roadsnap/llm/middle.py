"""Fill-in-the-middle: cut documents in three and put the middle part last.

A model trained on such texts learns to write what belongs between two given
parts. Cuts fall between units: a run of Latin letters, or any other single
character. Where the k-th unit of a text ends is answered by a wavelet matrix
over the classes of its bytes, one for all texts of a batch: the units up to
a place are the letter runs that begin before it plus the other characters,
two rank queries, and the place of a cut is found by bisection on their sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadsnap.llm.bpe import slices

#: Classes of bytes: a letter within a run, a later byte of a character, the
#: first letter of a run, the first byte of any other character.
INNER, LATER, START, OTHER = range(4)
#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")


class WaveletMatrix:
    """Counts of each symbol before any place of a sequence.

    One bit vector per bit of the symbols, highest first; each orders the
    sequence for the next one, zeros before ones. Only running counts of ones
    are kept.
    """

    def __init__(self, symbols: np.ndarray, bits: int) -> None:
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            one = (symbols >> bit & 1).astype(bool)
            ones = np.zeros(len(one) + 1, np.int32)
            np.cumsum(one, out=ones[1:])
            self.levels.append(ones)
            symbols = np.concatenate([symbols[~one], symbols[one]])

    def rank(self, symbol: int, place: np.ndarray) -> np.ndarray:
        """How often `symbol` stands before each place."""
        low, high = np.zeros_like(place), place
        for depth, ones in enumerate(self.levels):
            if symbol >> (len(self.levels) - 1 - depth) & 1:
                zeros = len(ones) - 1 - ones[-1]
                low, high = zeros + ones[low], zeros + ones[high]
            else:
                low, high = low - ones[low], high - ones[high]
        return high - low


def classify(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Classes of the bytes of texts that lie side by side, from `starts` on."""
    letter = (text | 32) - ord("a") < 26
    run = letter.copy()
    run[1:] &= ~letter[:-1]
    first = starts[starts < len(text)]
    run[first] = letter[first]
    return np.where(letter, np.where(run, START, INNER), np.where(text & 0xC0 == 0x80, LATER, OTHER)).astype(np.uint8)


class Units:
    """The units of texts that lie side by side in `text`, divided at `bounds`."""

    def __init__(self, text: np.ndarray, bounds: np.ndarray) -> None:
        self.matrix = WaveletMatrix(classify(text, bounds[:-1]), 2)
        self.low, self.high = bounds[:-1], bounds[1:]
        self.before = self._begun(self.low)
        self.count = self._begun(self.high) - self.before

    def _begun(self, place: np.ndarray) -> np.ndarray:
        return self.matrix.rank(START, place) + self.matrix.rank(OTHER, place)

    def end(self, k: np.ndarray) -> np.ndarray:
        """Where the first k units of each text end: the last place before
        which no more than k units begin."""
        low, high = self.low.copy(), self.high.copy()
        while (open_ := low < high).any():
            middle = (low + high + 1) // 2
            fits = self._begun(middle) - self.before <= k
            low, high = np.where(open_ & fits, middle, low), np.where(open_ & ~fits, middle - 1, high)
        return low

    def characters(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Characters between two places."""
        return high - low - self.matrix.rank(LATER, high) + self.matrix.rank(LATER, low)


def draws(key: Column, n: int) -> list[Column]:
    """n numbers below 2^32, fixed by a text."""
    digest = F.sha2(key, 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(n)]


def move_middle(docs: DataFrame, seed: int = 1, plain: int = 10, suffix_first: int = 20,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Move a middle part, cut at random, to the end of each document.

    Returns one row per input row: id; n, the units of the text; form;
    prefix_chars and middle_chars; output. A form is `psm` (prefix, suffix,
    middle), `spm` (suffix, prefix, middle) or `plain`, the text as it is,
    without lengths. `plain` percent of documents stay plain, and of the
    others `suffix_first` percent become spm. Null and empty texts are plain
    and empty; texts that hold a mark are plain, so every output can be undone.
    All draws follow from the seed and the id: rows with equal ids are cut
    alike if their texts are equal, and null ids count as an empty one.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    one, two, three, four = draws(F.concat(F.lit(f"{seed}:"), F.coalesce(docs[id_col].cast("string"), F.lit(""))), 4)
    marked = F.lit(False)
    for mark in MARKS:
        marked |= F.contains(text, F.lit(mark))
    form = F.when((text == "") | marked | (three % 100 >= 100 - plain), "plain")
    form = form.when(four % 100 < suffix_first, "spm").otherwise("psm")
    rows = docs.select(docs[id_col].alias("id"), text.alias("text"), form.alias("form"), one.alias("one"), two.alias("two"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p, s, m = (mark.encode() for mark in MARKS)
        for batch in slices(batches, 8 << 20):
            texts = batch.column("text").cast(pa.large_binary())
            bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
            data = memoryview(texts.buffers()[2] or b"")[bounds[0] : bounds[-1]]
            bounds = bounds - bounds[0]
            units = Units(np.frombuffer(data, np.uint8), bounds)
            one, two = (batch.column(c).to_numpy() % (units.count + 1) for c in ("one", "two"))
            first, second = units.end(np.minimum(one, two)), units.end(np.maximum(one, two))
            forms, outputs = batch.column("form").to_pylist(), []
            for form, *places in zip(forms, bounds[:-1].tolist(), first.tolist(), second.tolist(), bounds[1:].tolist()):
                prefix, middle, suffix = (data[a:b] for a, b in zip(places, places[1:]))
                parts = {"psm": (p, prefix, s, suffix, m, middle), "spm": (s, suffix, p, prefix, m, middle)}
                outputs.append(b"".join(parts.get(form, (prefix, middle, suffix))))
            plain = np.array([f == "plain" for f in forms], bool)
            lengths = [pa.array(units.characters(a, b), pa.int64(), mask=plain)
                       for a, b in ((units.low, first), (first, second))]
            output = pa.array(outputs, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(units.count, pa.int64()), batch.column("form"), *lengths, output],
                ["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restore(output: Column, form: Column) -> Column:
    """The text that an output of the given form was made from."""
    part = F.split(output, "|".join(MARKS), -1)
    psm = F.concat(F.get(part, 1), F.get(part, 3), F.get(part, 2))
    spm = F.concat(F.get(part, 2), F.get(part, 3), F.get(part, 1))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
