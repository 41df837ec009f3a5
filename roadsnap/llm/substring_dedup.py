"""Remove passages that occur elsewhere, found among suffixes of equal prefix.

A passage is repeated if a window of `width` words starts at two places of
the corpus. All suffixes of all documents would be far too many to compare, so
they are thinned out first. Each window names one of its PREFIX-word runs, the
one with the lowest hash; equal windows name equal runs. Neighbouring windows
mostly name the same run and form a region. The run is the prefix by which
regions are dealt to groups:

* a prefix that occurs once has no repeated window;
* a prefix whose regions are all equal has only repeated ones;
* for the others, one region of each kind goes to the group of its prefix.
  There the nodes that a suffix tree would have at depth `width` are numbered,
  and a window is repeated if its node has two leaves. Prefixes with very many
  kinds of regions are lengthened to whole windows, so that no group outgrows
  a task. Words are compared in both cases.

Counts are combined before every exchange, so a passage that a third of all
documents share is one row per task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsnap.session import materialize

WIDTH = 35
PREFIX = 12
#: Kinds of regions up to which a prefix keeps its length.
GROUP = 2000
#: Words for which the trees are built at once.
TREE_WORDS = 400_000
#: Windows that a task remembers having met.
WINDOWS = 50_000
#: Words whose hashes a Python worker remembers.
REMEMBERED = 500_000
MIXER = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[word] = xxhash.xxh64_intdigest(word)
        return found


hashes = WordHashes()


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIXER
    return x ^ (x >> np.uint64(29))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of `length` words, from the hashes of the words."""
    found, done, step, at = np.zeros(len(words) - length + 1, np.uint64), 0, 1, words
    while step <= length:  # `at` has the runs of `step` words, a power of two
        if length & step:
            found = mixed(found + MIXER) + at[done : done + len(found)]
            done += step
        at, step = mixed(at[: len(at) - step] * MIXER) + at[step:] if len(at) > step else at[:0], step * 2
    return mixed(found)


def regions(words: list[bytes], width: int) -> tuple[np.ndarray, ...]:
    """First window, number of windows, prefix and kind of every region, and
    the hash of every window."""
    if len(words) < width:
        return (np.zeros(0, np.int32),) * 2 + (np.zeros(0, np.uint64),) * 3
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    prefixes, windows = run_hashes(codes, min(PREFIX, width)), run_hashes(codes, width)
    span, named = len(prefixes) - len(windows) + 1, np.empty(len(windows), np.int64)
    for at in range(0, len(windows), 1 << 16):
        some = np.lib.stride_tricks.sliding_window_view(prefixes[at : at + (1 << 16) + span - 1], span)
        named[at : at + len(some)] = np.arange(at, at + len(some)) + some.argmin(axis=1)
    first = np.flatnonzero(np.r_[True, named[1:] != named[:-1]])
    n = np.diff(np.r_[first, len(windows)])
    kind = mixed(mixed(windows[first] + n.astype(np.uint64)) + windows[first + n - 1])
    return first.astype(np.int32), n.astype(np.int32), prefixes[named[first]], kind, windows


def repeated_starts(texts: list[list[bytes]], width: int) -> list[np.ndarray]:
    """For each text, whether the window at each start is found twice in all.

    The nodes of the suffix trees are numbered by depth: 1 word, 2, 4 and so
    on. A node at twice the depth is a pair of nodes, so every step compares
    words exactly.
    """
    number: dict[bytes, int] = {}
    nodes = np.array([number.setdefault(w, len(number)) for t in texts for w in t], np.int64)
    depth, count = 1, len(number)

    def pairs(gap: int) -> tuple[np.ndarray, int]:
        values, found = np.unique(nodes[: len(nodes) - gap] * count + nodes[gap:], return_inverse=True)
        return found, len(values)

    while depth * 2 <= width:
        nodes, count = pairs(depth)
        depth *= 2
    if depth < width:
        nodes, count = pairs(width - depth)
    ends = np.cumsum([len(t) for t in texts])
    starts = [np.arange(end - len(t), end - width + 1) for t, end in zip(texts, ends)]
    leaves = np.bincount(nodes[np.concatenate(starts)], minlength=count)
    return [leaves[nodes[s]] > 1 for s in starts]


def find_regions(docs: DataFrame, width: int) -> DataFrame:
    """Rows (doc, first, n, prefix, kind) of all regions of all documents."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [regions(t.as_py().split(), width)[:4] for t in batch.column("text")]
            docs = np.repeat(batch.column("doc").to_numpy(), [len(f[0]) for f in found])
            columns = [np.concatenate(c) for c in zip(*found)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (docs, *columns[:2], columns[2].view(np.int64), columns[3].view(np.int64))],
                ["doc", "first", "n", "prefix", "kind"])

    return docs.mapInArrow(find, "doc long, first int, n int, prefix long, kind long")


def cut_regions(wanted: DataFrame, width: int) -> DataFrame:
    """The words of the regions that each row of `wanted` lists with its text.

    Rows (group, prefix, kind, start, words). Where the prefix is lengthened,
    a row is one window, and its group is the window's hash; elsewhere it is a
    whole region, and has no start. A window that a task meets again is not
    sent to its group but settled at once, which a negative start says; a row
    without a region tells the group of it.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: dict[bytes, bool] = {}
        for batch in batches:
            rows = []
            for text, listed in zip(batch.column("text"), batch.column("regions").to_pylist()):
                words = text.as_py().split()
                windows = regions(words, width)[4].view(np.int64) if any(r["long"] for r in listed) else None
                for r in listed:
                    first, n = r["first"], r["n"]
                    if not r["long"]:
                        rows.append((r["prefix"], r["prefix"], r["kind"], None, b" ".join(words[first : first + n + width - 1])))
                        continue
                    for k, window in enumerate(windows[first : first + n].tolist()):
                        said = b" ".join(words[first + k : first + k + width])
                        if said not in met:
                            if len(met) >= WINDOWS:
                                met.clear()  # those forgotten go to their groups again
                            rows.append((window, r["prefix"], r["kind"], k, said))
                            met[said] = False
                            continue
                        if not met[said]:
                            rows.append((window, None, None, 0, said))
                            met[said] = True
                        rows.append((r["kind"], r["prefix"], r["kind"], -1 - k, None))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                             ["group", "prefix", "kind", "start", "words"])

    return wanted.mapInArrow(cut, "group long, prefix long, kind long, start int, words binary")


def grow_trees(rows: DataFrame, width: int) -> DataFrame:
    """Build the trees of all groups: (prefix, kind, found), where `found` has
    a bit for each repeated window of the region."""

    def build(held: list[tuple]) -> pa.RecordBatch:
        texts = [(prefix, kind, words.split()) for _, prefix, kind, start, words in held if start is None]
        flags = repeated_starts([words for *_, words in texts], width) if texts else []
        found = [(prefix, kind, sum(1 << int(k) for k in np.flatnonzero(f))) for (prefix, kind, _), f in zip(texts, flags)]
        paths = [row for row in held if row[3] is not None]
        leaves = Counter(words for *_, start, words in paths if start >= 0)
        found += [(prefix, kind, 1 << start) for _, prefix, kind, start, words in paths
                  if start >= 0 and prefix is not None and leaves[words] > 1]
        found += [(prefix, kind, 1 << (-1 - start)) for _, prefix, kind, start, _ in paths if start < 0]
        columns = zip(*found) if found else [[]] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["prefix", "kind", "found"])

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if len(held) * (width + 10) >= TREE_WORDS and row[0] != held[-1][0]:
                    yield build(held)
                    held = []
                held.append(row)
        yield build(held)

    dealt = rows.repartition("group").sortWithinPartitions("group")
    return dealt.mapInArrow(grow, "prefix long, kind long, found long")


def drop_windows(marked: DataFrame, width: int) -> DataFrame:
    """Remove the words of the windows that each row lists: id, n_words,
    n_removed and kept_text."""

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes = [], []
            for text, listed in zip(batch.column("text"), batch.column("marks")):
                words = text.as_py().split()
                n = len(words)
                if listed.is_valid:
                    first, found = (listed.values.field(k).to_numpy() for k in (0, 1))
                    row, bit = np.nonzero(found[:, None] >> np.arange(62) & 1)
                    edges = np.zeros(n + 1, np.int64)
                    np.add.at(edges, first[row] + bit, 1)
                    np.add.at(edges, first[row] + bit + width, -1)
                    words = list(compress(words, np.cumsum(edges)[:-1] == 0))
                texts.append(b" ".join(words))
                sizes.append((n, n - len(words)))
            counts = np.array(sizes, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts[:, 0]), pa.array(counts[:, 1]), pa.array(texts, pa.binary()).cast(pa.string())],
                ["id", "n_words", "n_removed", "kept_text"])

    return marked.mapInArrow(
        drop, f"id {marked.schema['id'].dataType.simpleString()}, n_words long, n_removed long, kept_text string")


def remove_repeats(docs: DataFrame, width: int = WIDTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every whole text without its repeated passages.

    Words are runs of characters other than blanks and line breaks, compared
    as they are. Each word inside a window of `width` words that also starts
    anywhere else, in the same document or another, goes. Returns one row per
    input row: id, n_words, n_removed and kept_text, the words left, with one
    blank between. Null texts have no words. Equal rows are each other's
    repeats.
    """
    if not 2 <= width <= 62 + PREFIX:
        raise ValueError(f"width must be from 2 to {62 + PREFIX}")
    named = docs.select(
        docs[id_col].alias("id"), F.xxhash64(docs[id_col], docs[text_col]).alias("doc"),
        F.coalesce(docs[text_col], F.lit("")).cast("binary").alias("text"),
    )
    found = materialize(find_regions(named.select("doc", "text"), width), "regions")
    prefixes = found.groupBy("prefix").agg(F.count("*").alias("times"), (F.min("kind") != F.max("kind")).alias("differ"))
    prefixes = materialize(prefixes.filter("times > 1").select("prefix", "differ"), "prefixes")
    again = materialize(found.join(prefixes, "prefix"), "repeated-prefixes")
    kinds = again.filter("differ").groupBy("prefix", "kind").agg(
        F.count("*").alias("times"), F.min(F.struct("doc", "first", "n")).alias("one"))
    kinds = materialize(kinds, "kinds")
    many = kinds.groupBy("prefix").agg((F.count("*") > GROUP).alias("long"))
    listed = kinds.join(materialize(many, "lengths"), "prefix").select("one.*", "prefix", "kind", "long")
    listed = listed.groupBy("doc").agg(F.collect_list(F.struct("first", "n", "prefix", "kind", "long")).alias("regions"))

    # Both joins take the same columns of the same texts, so that these are
    # dealt out once.
    texts = named.repartition("doc")
    trees = grow_trees(cut_regions(texts.join(listed.hint("shuffle_hash"), "doc"), width), width)
    whole = F.expr("shiftleft(1L, n) - 1")
    copies = kinds.filter("times > 1").select("prefix", "kind")
    marks = [
        again.filter("not differ").select("doc", "first", whole.alias("found")),
        again.filter("differ").join(copies, ["prefix", "kind"]).select("doc", "first", whole.alias("found")),
        kinds.filter("times = 1").join(trees.groupBy("prefix", "kind").agg(F.bit_or("found").alias("found")), ["prefix", "kind"])
        .filter("found != 0").select("one.doc", "one.first", "found"),
    ]
    marks = marks[0].union(marks[1]).union(marks[2]).groupBy("doc").agg(
        F.collect_set(F.struct("first", "found")).alias("marks"))
    return drop_windows(texts.join(marks.hint("shuffle_hash"), "doc", "left"), width)
