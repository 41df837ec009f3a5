"""Quality classifier: a sparse ensemble of rules over text statistics.

Small trees are grown on weighted draws of labelled documents. Every path
from a root to a node is a rule: a conjunction of thresholds on statistics.
A logistic model with a lasso penalty gives the rules weights, most of them
zero. The rest is compiled into one Spark column expression, so scoring runs
inside the query plan.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadsnap.llm.text_stats import text_counts
from roadsnap.session import materialize

#: Labelled documents that a model is fitted on, at most about so many.
SAMPLE = 20_000


def statistics() -> dict[str, Column]:
    """The statistics that rules may ask about."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    return {
        "words": F.col("n_words").cast("double"),
        "word_length": F.col("word_chars") / words,
        "symbols": F.col("n_symbols") / chars,
        "capitals": F.col("n_upper") / chars,
        "marks": F.col("n_marks") / chars,
        "digits": F.col("n_digits") / chars,
        "distinct": F.col("n_distinct") / words,
        "stutters": F.col("n_stutters") / words,
        "repeated_lines": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
    }


class Condition(NamedTuple):
    statistic: int
    above: bool
    threshold: float


Rule = frozenset[Condition]


class RuleModel(NamedTuple):
    bias: float
    rules: list[tuple[Rule, float]]

    def score(self, names: list[str]) -> Column:
        """The probability of label 1, as an expression over the statistics."""
        total = F.lit(self.bias)
        for rule, weight in self.rules:
            holds = F.lit(True)
            for c in sorted(rule):
                holds = holds & ((F.col(names[c.statistic]) > c.threshold) if c.above else (F.col(names[c.statistic]) <= c.threshold))
            total = total + F.when(holds, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(rule: Rule, x: np.ndarray) -> np.ndarray:
    """For which rows of `x` a rule holds."""
    found = np.ones(len(x), bool)
    for c in rule:
        found &= (x[:, c.statistic] > c.threshold) == c.above
    return found


def tree_rules(x: np.ndarray, y: np.ndarray, w: np.ndarray, depth: int, rng: np.random.Generator,
               path: Rule = frozenset()) -> list[Rule]:
    """The paths to all nodes below the root of a tree grown on weighted rows."""
    if depth == 0 or len(y) < 20 or y.min() == y.max():
        return []
    best = (1e-9, None)
    total, ones = w.sum(), (w * y).sum()
    for k in rng.choice(x.shape[1], max(2, x.shape[1] // 2), replace=False):
        order = np.argsort(x[:, k], kind="stable")
        values, left = x[order, k], np.cumsum(w[order])[:-1]
        left_ones = np.cumsum((w * y)[order])[:-1]
        right, right_ones = total - left, ones - left_ones
        gain = left_ones**2 / left + right_ones**2 / np.maximum(right, 1e-12) - ones**2 / total
        gain[values[1:] == values[:-1]] = 0
        if gain.max() > best[0]:
            at = int(gain.argmax())
            best = (gain[at], Condition(int(k), True, float((values[at] + values[at + 1]) / 2)))
    if best[1] is None:
        return []
    found = []
    for c in (best[1], best[1]._replace(above=False)):
        rows, rule = holds(frozenset([c]), x), path | {c}
        found += [rule, *tree_rules(x[rows], y[rows], w[rows], depth - 1, rng, rule)]
    return found


def lasso_logistic(r: np.ndarray, y: np.ndarray, penalty: float, steps: int = 400) -> tuple[float, np.ndarray]:
    """Bias and weights by accelerated proximal gradient descent."""
    a = np.column_stack([np.ones(len(y)), r])
    size = 4 * len(y) / max(np.linalg.norm(a, 2) ** 2, 1e-12)
    now = ahead = np.zeros(a.shape[1])
    for k in range(1, steps + 1):
        new = ahead - size * a.T @ (1 / (1 + np.exp(-a @ ahead)) - y) / len(y)
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - size * penalty, 0)
        ahead, now = new + (k - 1) / (k + 2) * (new - now), new
    return float(now[0]), now[1:]


def fit(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 3, penalty: float = 0.002, seed: int = 3) -> RuleModel:
    """Fit rules to statistics `x` and labels `y` (0 or 1).

    With labels of one kind only, or none, the model is their smoothed share.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    if len(y) == 0 or y.min() == y.max():
        return RuleModel(float(np.log(share / (1 - share))), [])
    rng, rules = np.random.default_rng(seed), {}
    for _ in range(trees):
        rows = rng.choice(len(y), min(len(y), 4000))
        # Both labels weigh the same in a tree, however rare one is.
        w = np.where(y[rows] == 1, 0.5 / share, 0.5 / (1 - share))
        for rule in tree_rules(x[rows], y[rows].astype(float), w, depth, rng):
            rules.setdefault(holds(rule, x).tobytes(), rule)
    found = list(rules.values())
    bias, weights = lasso_logistic(np.column_stack([holds(r, x) for r in found]).astype(float), y, penalty)
    return RuleModel(bias, [(r, float(v)) for r, v in zip(found, weights) if v])


def draw_labels(labels: DataFrame, label_col: str, id_col: str = "doc_id") -> DataFrame:
    """At most about SAMPLE rows (id, label): those with the lowest hashes.

    Null labels and ids are left out.
    """
    given = labels.select(labels[id_col].alias("id"), labels[label_col].cast("int").alias("label")).dropna()
    share = SAMPLE / max(given.count(), 1)
    return given.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20))


def with_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id and statistics of every whole text, stored."""
    counts = text_counts(docs, id_col, text_col, repeats=False)
    return materialize(counts.select("id", *[c.alias(n) for n, c in statistics().items()]), "quality-statistics")


def learn(counted: DataFrame, drawn: DataFrame) -> RuleModel:
    """Fit a model to the rows of a table of statistics that have a label.

    `drawn` comes from draw_labels; its size is bounded, so it is broadcast.
    """
    rows = counted.join(F.broadcast(drawn), "id").select("id", "label", *statistics()).toPandas().sort_values("id")
    return fit(rows[list(statistics())].to_numpy(float), rows["label"].to_numpy())


def score_quality(counted: DataFrame, model: RuleModel) -> DataFrame:
    """id and score of every row, null and empty texts included."""
    return counted.select("id", model.score(list(statistics())).alias("score"))


def keep_good(docs: DataFrame, labels: DataFrame, label_col: str, least: float, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """The rows of `docs` whose score is at least `least`, learned from `labels`.

    Null and empty texts are scored by their statistics, which are zeros.
    Repeated rows share a score, so all of them stay or go. Null ids are scored
    but never learned from.
    """
    drawn = draw_labels(labels, label_col, id_col)
    ids = drawn.select(F.col("id").alias("_labelled"))
    labelled = docs.join(F.broadcast(ids), docs[id_col] == ids["_labelled"], "left_semi")
    model = learn(with_statistics(labelled, id_col, text_col), drawn)
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    counts = text_counts(rows, "id", "text", ("row",), repeats=False)
    scored = counts.select("row", *[c.alias(n) for n, c in statistics().items()])
    return scored.filter(model.score(list(statistics())) >= least).select("row.*")
