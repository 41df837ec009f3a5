"""Quality rules, and robust multivariate outliers among what passes them.

Fixed rules come first. Then each language and source gets the minimum
covariance determinant estimate of its documents' statistics: the centre and
covariance of the most concentrated three quarters, found by repeated
concentration steps. The same is estimated for each language and for all
documents, and every estimate is blended with the wider one, which counts the
less the more documents there are. A document far from the centre in
Mahalanobis distance is rejected. A step is two aggregates over a table of numbers, so a source
that holds a third of the corpus costs no more than many small ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadsnap.llm.text_stats import text_counts
from roadsnap.session import materialize

#: Share of a group's documents that the estimate rests on.
CORE = 0.75
#: Covariance of normal documents in six statistics against that of their core:
#: CORE / P(chi-square with 8 degrees <= 7.84, its CORE quantile with 6).
CORE_SPREAD = 1.36
STEPS = 6
#: Documents that the wider estimate counts for when it is blended in.
PRIOR_ROWS = 100
#: Squared distance beyond which a document is rejected: the 0.9999 quantile of
#: chi-square with 6 degrees of freedom, one for each statistic.
FAR = 27.86
#: Words of average text that are mixed into a statistic, so that short texts
#: don't look odd by chance.
PRIOR_WORDS = 50
PRIOR_CHARS = 5.5


def statistics() -> dict[str, tuple[Column, float]]:
    """The transformed statistics, each with the least standard deviation
    that is taken for real."""
    words = F.col("n_words") + PRIOR_WORDS
    return {
        "word_length": (F.log((F.col("word_chars") + PRIOR_WORDS * PRIOR_CHARS) / words), 0.04),
        "symbols": (F.sqrt(F.col("n_symbols") / words), 0.05),
        "capitals": (F.sqrt(F.col("n_upper") / words), 0.08),
        "marks": (F.sqrt(F.col("n_marks") / words), 0.05),
        "stutters": (F.sqrt(F.col("n_stutters") / words), 0.08),
        "repeats": (F.sqrt(F.col("n_repeat_words") / words), 0.08),
    }


def base_failed() -> Column:
    """The fixed rules: fewer than ten words, or over a fifth of them in
    repeated five-word windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _groups(rows: DataFrame) -> DataFrame:
    """Add `bins`: names of a row's source, of its language and of all rows."""
    options = {"ignoreNullFields": "false"}
    return rows.withColumn("bins", F.array(
        F.to_json(F.struct("lang", "source"), options), F.to_json(F.struct("lang"), options), F.lit("")))


def blend(n: float, own: tuple[np.ndarray, np.ndarray], wider: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Centre and covariance of n documents mixed with PRIOR_ROWS wider ones.

    The distance between both centres counts as spread. So a source whose
    texts are all unusual keeps them, unless it has four or fewer, which tell
    little about what is usual there.
    """
    share, off = n / (n + PRIOR_ROWS), own[0] - wider[0]
    return wider[0] + share * off, share * own[1] + (1 - share) * wider[1] + share * (1 - share) * np.outer(off, off)


def blended_estimates(rows: DataFrame, names: list[str], floors: list[float]) -> DataFrame:
    """Centre and inverse covariance for each source (`bin`) of `rows`, which
    have `bins`: each source blended with its language, that with all rows."""
    d = len(names)
    found = robust_estimates(rows.select(F.explode("bins").alias("bin"), *names), names, floors)
    level = lambda k: found.select(F.col("bin").alias(f"bin{k}"), F.struct("n", "centre", "inverse").alias(f"level{k}"))
    least = np.diag(np.square(floors))
    whole = lambda inverse: least + CORE_SPREAD * (np.linalg.inv(np.array(inverse).reshape(d, d)) - least)
    chains = rows.select(*[F.col("bins")[k].alias(f"bin{k}") for k in range(3)]).distinct()
    for k in range(3):
        chains = chains.join(level(k), f"bin{k}")

    def mix(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            centres, inverses = [], []
            for levels in zip(b["level2"], b["level1"], b["level0"]):
                parts = [(x["n"], (np.array(x["centre"]), whole(x["inverse"]))) for x in levels]
                known = parts[0][1]
                for n, own in parts[1:]:
                    known = blend(n, own, known)
                centres.append(known[0].tolist())
                inverses.append(np.linalg.inv(known[1]).ravel().tolist())
            yield pd.DataFrame({"bin": b["bin0"], "centre": centres, "inverse": inverses})

    return materialize(chains.mapInPandas(mix, "bin string, centre array<double>, inverse array<double>"), "blended")


def robust_estimates(rows: DataFrame, names: list[str], floors: list[float]) -> DataFrame:
    """Centre, inverse covariance (row by row) and size n of the core for each
    `bin` of `rows`."""
    d = len(names)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    x = [F.col(n) for n in names]
    off = [x[i] - F.col("centre")[i] for i in range(d)]

    def invert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            centres, inverses = [], []
            for old, n, sums, products in zip(b["centre"], b["n"], b["sums"], b["products"]):
                mean, cov = np.array(sums) / n, np.zeros((d, d))
                for (i, j), p in zip(pairs, products):
                    cov[i, j] = cov[j, i] = p / n - mean[i] * mean[j]
                inverses.append(np.linalg.inv(cov + np.diag(np.square(floors))).ravel().tolist())
                centres.append((np.array(old) + mean).tolist())
            yield pd.DataFrame({"bin": b["bin"], "n": b["n"], "centre": centres, "inverse": inverses})

    # The first step starts from the medians, with independent statistics.
    middle = rows.groupBy("bin").agg(*[F.percentile_approx(c, [0.16, 0.5, 0.84], 1000).alias(n) for n, c in zip(names, x)])
    spread = [F.greatest((F.col(n)[2] - F.col(n)[0]) / 2, F.lit(f)) for n, f in zip(names, floors)]
    estimates = middle.select(
        "bin", F.array(*[F.col(n)[1] for n in names]).alias("centre"),
        F.array(*[F.pow(spread[i], -2) if i == j else F.lit(0.0) for i in range(d) for j in range(d)]).alias("inverse"),
    )
    for _ in range(STEPS):
        estimates = materialize(estimates, "estimates")
        near = rows.join(estimates.select("bin", "centre", "inverse"), "bin").withColumn("far", distance(names))
        limits = near.groupBy("bin").agg(F.percentile_approx("far", CORE, 1000).alias("limit"))
        core = near.join(materialize(limits, "limits"), "bin").filter("far <= limit")
        sums = core.groupBy("bin").agg(
            F.first("centre").alias("centre"), F.count("*").alias("n"),
            F.array(*[F.sum(c) for c in off]).alias("sums"),
            F.array(*[F.sum(off[i] * off[j]) for i, j in pairs]).alias("products"),
        )
        estimates = sums.mapInPandas(invert, "bin string, n long, centre array<double>, inverse array<double>")
    return materialize(estimates, "estimates")


def distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance of a row joined with its estimate."""
    d = len(names)
    off = [F.col(n) - F.col("centre")[i] for i, n in enumerate(names)]
    total = F.lit(0.0)
    for i in range(d):
        for j in range(i, d):
            total = total + off[i] * off[j] * F.col("inverse")[i * d + j] * (1 if i == j else 2)
    return total


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  source_col: str = "source") -> DataFrame:
    """Judge every whole text: id, the counts, base_failed, distance and kept.

    Documents that fail the fixed rules are rejected and play no part in the
    estimates. Null languages and sources form groups of their own; null
    texts count as empty, and fail.
    """
    named = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"), docs[lang_col].alias("lang"),
                        docs[source_col].alias("source"))
    wanted = statistics()
    names, floors = list(wanted), [floor for _, floor in wanted.values()]
    counts = text_counts(named, "id", "text", ("lang", "source")).withColumn("base_failed", base_failed())
    counts = materialize(counts.withColumns({n: c for n, (c, _) in wanted.items()}), "text-counts")
    rows = materialize(_groups(counts.filter("not base_failed")), "quality-rows")
    estimates = blended_estimates(rows, names, floors)
    judged = rows.withColumn("bin", F.col("bins")[0]).join(estimates, "bin").withColumn("distance", distance(names))
    judged = judged.select(*counts.columns, "distance", (F.col("distance") <= FAR).alias("kept"))
    failed = counts.filter("base_failed").select("*", F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept"))
    return judged.union(failed).drop("lang", "source", *names)
