"""Source targets by a plain calculation, and the whole pipeline."""

import os
import random
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from roadsnap.llm import mixing


def _targets(sizes, weights, total, most):
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    want, full = total * sum(sizes.values()), {}
    while True:
        free = {s: w for s, w in weight.items() if s not in full}
        level = (want - sum(full.values())) / sum(free.values()) if free else 0
        over = {s: most * sizes[s] for s, w in free.items() if level * w > most * sizes[s]}
        if not over:
            return full | {s: level * w for s, w in free.items()}
        full |= over


def test_targets_and_totals(make_docs):
    rnd = random.Random(7)
    names = ["z", "a", "é", "B", None, "", "hot"]
    rows = [(k, "w " * rnd.choice([0, 1, 5, 40, 300]), None, rnd.choice(names[:6]) if k % 3 else "hot") for k in range(3000)]
    sizes = defaultdict(int)
    for _, text, _, source in rows:
        sizes[source] += len(text.split())
    want = _targets(dict(sizes), [3, 1, 2], 1.5, 2.0)
    docs = make_docs(rows)
    got = mixing.plan_mix(docs, [3, 1, 2]).collect()
    assert len(got) == len(rows)
    taken = Counter()
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source]) and 0 <= r.copies <= 2
        taken[r.source] += r.copies * r["size"]
    assert all(abs(taken[s] - want[s]) <= 0.02 * want[s] + 300 for s in want)
    assert sorted(map(str, mixing.plan_mix(docs.repartition(5), [3, 1, 2]).collect())) == sorted(map(str, got))
    mixed = mixing.mix_documents(docs, [3, 1, 2])
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.id: r.copies for r in got if r.copies})


def test_odd_rows_and_no_rows(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    assert mixing.plan_mix(docs, [1.0]).count() == len(odd_rows)
    assert mixing.plan_mix(docs.limit(0), [1.0]).count() == 0
    assert mixing.mix_documents(make_docs([(1, None), (2, "")]), [1.0]).count() == 0
    with pytest.raises(ValueError):
        mixing.plan_mix(docs, [])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pipeline_on_whole_tables(spark, data_root, folder):
    assert corpus_pipeline.run(spark, os.path.join(data_root, folder)).filter("n_tokens > 0").count() > 0
