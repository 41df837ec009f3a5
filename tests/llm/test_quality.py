"""Language, quality classifier and quality rules: held-out accuracy and
plain recounts."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadsnap.llm import language, outliers, rule_ensemble, text_stats

#: Made-up languages: each has its own syllables.
SYLLABLES = {"aa": ["ka", "to", "mi", "re"], "bb": ["sch", "ung", "ei", "ber"], "cc": ["ção", "ñe", "lla", "os"]}


def _text(rnd, lang, n):
    return " ".join("".join(rnd.choices(SYLLABLES[lang], k=rnd.randint(1, 4))) for _ in range(n))


def test_language_of_unseen_texts(spark, make_docs, odd_rows):
    rnd = random.Random(6)
    rows = [(k, _text(rnd, lang, rnd.randint(3, 300)), lang) for k, lang in enumerate(sorted(SYLLABLES) * 60)]
    docs = make_docs([*rows, (900, None, "aa"), (901, "ka to", None)])
    model = language.train(language.draw_passages(docs.filter("doc_id % 4 != 0")))
    assert model.languages == ["aa", "bb", "cc"]
    got = {r.id: r for r in language.identify(docs, model).collect()}
    assert np.mean([got[k].lang_pred == lang for k, _, lang in rows if k % 4 == 0]) > 0.97
    odd = language.identify(make_docs([*odd_rows, (70, "123 ?!"), (71, "ka")]), model).collect()
    letters = {k: any(c.isalpha() for c in t or "") for k, t in [*odd_rows, (70, "1"), (71, "ka")] if k is not None}
    assert len(odd) == len(odd_rows) + 2
    assert all((r.lang_pred != "und") == letters[r.id] and 0 <= r.score <= 1 for r in odd if r.id is not None)
    assert all(not r.accepted for r in odd if r.lang_pred == "und")


def test_language_without_labels(make_docs):
    docs = make_docs([(1, "ka to")])
    model = language.train(language.draw_passages(docs))
    assert [(r.lang_pred, r.score) for r in language.identify(docs, model).collect()] == [("und", 0.0)]


def test_counts_against_a_plain_recount(make_docs, odd_rows):
    rnd = random.Random(2)
    rows = [r for r in odd_rows if r[0] is not None]
    rows += [(100 + k, "".join(rnd.choices(["a ", "b ", "cé ", "# ", "<!", "\n", "a b c d e "], k=60))) for k in range(50)]
    got = Counter(tuple(r) for r in text_stats.text_counts(make_docs(rows)).select(
        "id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect())
    want = Counter()
    for k, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want[k, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)] += 1
    assert got == want


def _good(rnd):
    return _text(rnd, rnd.choice(["aa", "bb", "cc"]), rnd.randint(12, 200)).capitalize() + "."


def _bad(rnd):
    words = _good(rnd).split()
    return rnd.choice([lambda: " ".join(w + "###" for w in words), lambda: " ".join(words).upper() + "!!!",
                       lambda: " ".join(w for w in words[:8] for _ in range(20))])()


def test_quality_classifier_on_held_out_rows(spark, make_docs):
    rnd = random.Random(9)
    label = {k: int(rnd.random() < 0.7) for k in range(900)}
    docs = make_docs([*((k, _good(rnd) if good else _bad(rnd)) for k, good in label.items()), (None, None), (950, "")])
    labels = spark.createDataFrame([*((k, v) for k, v in label.items() if k % 5), (950, None), (None, 1)], "doc_id long, quality int")
    counted = rule_ensemble.with_statistics(docs)
    model = rule_ensemble.learn(counted, rule_ensemble.draw_labels(labels, "quality"))
    got = {r.id: r.score for r in rule_ensemble.score_quality(counted, model).collect()}
    assert len(got) == 902 and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[k] >= 0.3) == v for k, v in label.items() if k % 5 == 0]) > 0.97
    assert 0 < len(model.rules) < 100
    left = rule_ensemble.keep_good(docs, labels, "quality", 0.3)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {k for k, s in got.items() if s >= 0.3}


def test_quality_classifier_with_labels_of_one_kind(spark, make_docs):
    docs = make_docs([(1, "a b"), (2, None)])
    for rows in ([], [(1, 1)]):
        labels = spark.createDataFrame(rows, "doc_id long, quality int")
        assert rule_ensemble.keep_good(docs, labels, "quality", 0.3).count() == 2
        assert rule_ensemble.keep_good(docs.limit(0), labels, "quality", 0.3).count() == 0


def test_outliers_of_each_source(spark, make_docs, odd_rows):
    rnd = random.Random(5)
    rows = [(k, _text(rnd, "aa", rnd.randint(12, 300)), "aa", rnd.choice(["big", "big", "small", None])) for k in range(900)]
    bad = [(2000 + k, " ".join(w + "##" for w in _text(rnd, "aa", 60).split()), "aa", "big") for k in range(60)]
    docs = make_docs([*rows, *bad, *((k, t, None, "odd") for k, t in odd_rows)])
    got = outliers.quality_rules(docs)
    assert got.count() == docs.count()
    kept = {r.id for r in got.filter("kept").collect()}
    assert np.mean([r[0] in kept for r in rows]) > 0.995
    assert not kept & {r[0] for r in bad}
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    assert got.filter(failed != F.col("base_failed")).count() == 0 and got.filter("base_failed and kept").count() == 0
    assert outliers.quality_rules(docs.limit(0)).count() == 0


def test_small_source_of_unusual_texts(make_docs):
    # made-up tables in a small source, and made-up junk in another one
    rnd = random.Random(8)
    prose = [(k, _text(rnd, "aa", rnd.randint(60, 200)), "aa", f"prose{k % 3}") for k in range(420)]
    table = lambda: " ".join(w + rnd.choice(["", " |", " |"]) for w in _text(rnd, "aa", rnd.randint(60, 200)).split())
    tables = [(1000 + k, table(), "aa", "tables") for k in range(40)]
    junk = [(2000 + k, " ".join(w + "##" for w in _text(rnd, "aa", 60).split()), "aa", "prose0") for k in range(9)]
    lone = [(3000, junk[0][1], "aa", "lone"), (3001, prose[0][1], "aa", None)]
    kept = {r.id for r in outliers.quality_rules(make_docs([*prose, *tables, *junk, *lone])).filter("kept").collect()}
    assert {r[0] for r in tables} <= kept
    assert np.mean([r[0] in kept for r in prose]) > 0.99
    assert not kept & {3000, *(r[0] for r in junk)} and 3001 in kept


def test_short_junk_is_told_from_short_texts(make_docs):
    # made-up texts; in the junk every word is written twice
    half = outliers.FAR / 2
    assert np.exp(-half) * (1 + half + half**2 / 2) == pytest.approx(1e-4, rel=0.01)
    rnd = random.Random(4)
    words = lambda n: ["".join(rnd.choices(SYLLABLES["aa"], k=6)) for _ in range(n)]
    clean = [(k, " ".join(words(rnd.choice([12, 20, 40, 200]))), "aa", "s") for k in range(300)]
    junk = [(1000 + k, " ".join(w for w in words(20 + k) for _ in range(2)), "aa", "s") for k in range(10)]
    kept = {r.id for r in outliers.quality_rules(make_docs([*clean, *junk])).filter("kept").collect()}
    assert kept == {r[0] for r in clean}


def test_robust_estimate_ignores_a_far_quarter(spark):
    rng = np.random.default_rng(1)
    near = rng.multivariate_normal([1, -2], [[2, 0.8], [0.8, 1]], 3000)
    far = rng.normal(40, 1, (700, 2))
    rows = spark.createDataFrame([("g", float(a), float(b)) for a, b in np.vstack([near, far])], "bin string, x double, y double")
    (r,) = outliers.robust_estimates(rows, ["x", "y"], [0.01, 0.01]).collect()
    assert np.allclose(r.centre, [1, -2], atol=0.2)
    shape = np.linalg.inv(np.array(r.inverse).reshape(2, 2))
    assert shape[0, 1] / np.sqrt(shape[0, 0] * shape[1, 1]) == pytest.approx(0.8 / np.sqrt(2), abs=0.1)


def test_passages_of_text_without_blanks(make_docs):
    from roadsnap.llm import language

    # made-up text in one run of 10,000 characters
    text = "".join(chr(0x4E00 + k) for k in range(10_000))
    drawn = language.draw_passages(make_docs([(1, text, "zh"), (2, "one two", "en")]))
    assert "".join(t.replace(" ", "") for t, lang in sorted(drawn, key=lambda d: text.find(d[0][:100])) if lang == "zh") == text
