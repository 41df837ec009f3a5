"""Language identification by averaged subword embeddings.

A text is the average of the embeddings of its subwords: the letter n-grams
of its words, with word ends marked, hashed into a fixed number of buckets. A
linear softmax turns the average into one probability per language. Both
layers are trained together by stochastic gradient descent on passages drawn
from labelled texts. Passages kept aside set the temperature that makes the
probabilities honest, and the least probability at which an answer is
accepted.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKET_BITS = 16
LONGEST = 4
#: Any large odd number spreads the hashes.
MIXER = np.uint64(0x9E3779B97F4A7C15)
#: Words of a training passage, and passages drawn per language.
PASSAGE = 40
#: Words, those of over 100 characters in pieces.
RUNS = re.compile(r"\S{1,100}")
PASSAGES = 1500
#: Words whose scores a Python worker remembers.
REMEMBERED = 300_000


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the letter n-grams of words, and which word each is from."""
    letters = (w if w.isalpha() else "".join(c if c.isalpha() else " " for c in w) for w in words)
    marked = ["".join([f"<{run}>" for run in w.lower().split()]) for w in letters]
    codes = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    owner, run = np.repeat(np.arange(len(words)), [len(m) for m in marked]), np.cumsum(codes == ord("<"))
    buckets, owners, hashes = [codes[:0]], [owner[:0]], np.zeros(len(codes) + 1, np.uint64)
    for n in range(1, min(LONGEST, len(codes)) + 1):
        hashes = (hashes[:-1] + codes[n - 1 :]) * MIXER
        whole = run[: len(hashes)] == run[n - 1 :]
        buckets.append((hashes[whole] ^ (hashes[whole] >> np.uint64(29))) * MIXER >> np.uint64(64 - BUCKET_BITS))
        owners.append(owner[: len(hashes)][whole])
    return np.concatenate(buckets).astype(np.int64), np.concatenate(owners)


class LanguageModel:
    """Scores of languages; `table` holds each bucket's part in each score."""

    def __init__(self, languages: list[str], table: np.ndarray, bias: np.ndarray, temperature: float, least: float):
        self.languages, self.table, self.bias = languages, table, bias
        self.temperature, self.least = temperature, least
        self.seen: dict[str, int] = {}
        self.sums = np.zeros((1024, len(languages) + 1), np.float32)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"seen": {}, "sums": self.sums[:1024] * 0}

    def _learn(self, words: list[str]) -> None:
        start, end = len(self.seen), len(self.seen) + len(words)
        while end > len(self.sums):
            self.sums = np.concatenate([self.sums, np.zeros_like(self.sums)])
        buckets, owner = subwords(words)
        for k in range(len(self.languages)):
            self.sums[start:end, k] = np.bincount(owner, self.table[buckets, k], len(words))
        self.sums[start:end, -1] = np.bincount(owner, minlength=len(words))
        self.seen.update(zip(words, range(start, end)))

    def predict(self, text: str | None, part: int = 50_000) -> tuple[str, float]:
        """The likeliest language of a whole text, and its probability.

        A text without letters is undetermined, with probability 0.
        """
        words, total = (text or "").split(), np.zeros(len(self.languages) + 1)
        for start in range(0, len(words), part):
            some = words[start : start + part]
            if len(self.seen) + len(some) > REMEMBERED:
                self.seen.clear()
            if new := set(some).difference(self.seen):
                self._learn(list(new))
            total += self.sums[np.fromiter(map(self.seen.__getitem__, some), np.int64, len(some))].sum(axis=0, dtype=float)
        if not total[-1] or not self.languages:
            return UNDETERMINED, 0.0
        chances = softmax((total[:-1] / total[-1] + self.bias) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def draw_passages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  passages: int = PASSAGES) -> list[tuple[str, str]]:
    """About `passages` (passage, language) pairs of each language.

    They come from all over the labelled texts: a passage is drawn when its
    hash falls below the share that its language allows. Every passage has at
    most PASSAGE words, so what reaches the driver is bounded. Text written
    without blanks is cut into runs of 100 characters, which count as words.
    """
    rows = labelled.select(labelled[text_col].alias("text"), labelled[lang_col].alias("lang")).dropna()
    sizes = rows.groupBy("lang").agg(F.sum(F.ceil(F.regexp_count("text", F.lit(RUNS.pattern)) / PASSAGE + 0.01)).alias("n"))
    share = {r["lang"]: passages / max(r["n"], 1) for r in sizes.collect()}

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                words = RUNS.findall(text)
                for at in range(0, len(words), PASSAGE):
                    passage = " ".join(words[at : at + PASSAGE])
                    if zlib.crc32(passage.encode()) < share[lang] * 2**32:
                        found.append((passage, lang))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.string()) for k in (0, 1)], ["text", "lang"])

    drawn = rows.mapInArrow(draw, "text string, lang string").distinct()
    return sorted((r["text"], r["lang"]) for r in drawn.collect())


def train(examples: list[tuple[str, str]], dimensions: int = 16, epochs: int = 6, rate: float = 0.5,
          accuracy: float = 0.99, seed: int = 7) -> LanguageModel:
    """Fit the embeddings and the softmax layer to (text, language) pairs.

    A tenth of the pairs is kept aside to calibrate: the temperature is the
    one with the highest likelihood, and the least accepted probability is
    the lowest above which `accuracy` of the answers are right. Short pieces
    of the passages are trained on as well.
    """
    rng = np.random.default_rng(seed)
    languages = sorted({lang for _, lang in examples})
    if not languages:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0), np.float32), np.zeros(0), 1.0, 0.0)
    bags, labels = [], []
    for text, lang in examples:
        words = text.split()
        for some in (words, words[: int(rng.integers(1, 9))]):
            if len(bag := subwords(some)[0]):
                bags.append(np.unique(bag, return_counts=True))
                labels.append(languages.index(lang))
    y, aside = np.array(labels, int), rng.random(len(bags)) < 0.1
    vectors = rng.normal(0, 0.1, (1 << BUCKET_BITS, dimensions))
    weights, bias = np.zeros((dimensions, len(languages))), np.zeros(len(languages))

    def averages(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        buckets = np.concatenate([bags[i][0] for i in rows])
        share = np.concatenate([bags[i][1] / bags[i][1].sum() for i in rows])
        owner = np.repeat(np.arange(len(rows)), [len(bags[i][0]) for i in rows])
        starts = np.searchsorted(owner, np.arange(len(rows)))
        return np.add.reduceat(vectors[buckets] * share[:, None], starts), buckets, share, owner

    train_rows = np.flatnonzero(~aside)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for rows in np.array_split(rng.permutation(train_rows), max(1, len(train_rows) // 32)):
            if not len(rows):
                continue
            x, buckets, share, owner = averages(rows)
            error = softmax(x @ weights + bias)
            error[np.arange(len(rows)), y[rows]] -= 1
            pull = error @ weights.T
            weights -= step * x.T @ error / len(rows) * 8
            bias -= step * error.mean(axis=0)
            np.add.at(vectors, buckets, -step * 8 * share[:, None] * pull[owner])
    rows = np.flatnonzero(aside) if aside.any() else train_rows
    scores = averages(rows)[0] @ weights + bias
    likelihood = lambda t: np.log(softmax(scores / t)[np.arange(len(rows)), y[rows]] + 1e-12).sum()
    temperature = float(max(np.geomspace(0.05, 20, 60), key=likelihood))
    chances = softmax(scores / temperature)
    order = np.argsort(-chances.max(axis=1))
    right = np.cumsum((chances.argmax(axis=1) == y[rows])[order]) / np.arange(1, len(rows) + 1)
    good = np.flatnonzero(right >= accuracy)
    least = float(chances.max(axis=1)[order][good[-1]]) if len(good) else 1.0
    return LanguageModel(languages, (vectors @ weights).astype(np.float32), bias, temperature, least)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every whole text: id, lang_pred, score and accepted.

    lang_pred is the likeliest learned language, or `und` for a null text or
    one without letters; `accepted` says whether its probability reaches what
    the model asks for. Only the text is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            found = [known.predict(t.as_py()) for t in batch.column("text")]
            scores = pa.array([s for _, s in found], pa.float64())
            accepted = pa.array([lang != UNDETERMINED and s >= known.least for lang, s in found], pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([lang for lang, _ in found], pa.string()), scores, accepted],
                ["id", "lang_pred", "score", "accepted"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return rows.mapInArrow(add, f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double, accepted boolean")
