"""The dataset manifest against trees built in memory."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from roadsnap.llm import manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree_root(nodes):
    while len(nodes) > 1:
        nodes = [h(*nodes[k : k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0]


def row_hash(*values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


@pytest.mark.parametrize("leaves", [1, 2, 3, 4, 9, 10, 27, 31])
def test_places_in_the_log(leaves):
    digests = [h(str(k)) for k in range(leaves)]
    levels = manifest.height(leaves, 9)
    log = manifest.write_log(digests, levels)
    nodes = digests
    for level in range(levels + 1):
        assert [log[manifest.place(level, k, leaves)] for k in range(len(nodes))] == nodes
        nodes = [h(*nodes[k : k + 3]) for k in range(0, len(nodes), 3)]
    assert len(log) == len(set(manifest.place(level, k, leaves) for level in range(levels + 1)
                               for k in range(-(-leaves // 3**level))))
    for k, leaf in enumerate(digests):
        assert manifest.fold(leaf, manifest.siblings("".join(log), k, leaves, levels)) == log[-1]


@pytest.mark.parametrize("levels", [1, 8])
def test_changed_documents_are_found(spark, tmp_path, levels):
    rows = [(k, f"text {k}\n", "en", [None, "", "web", "é"][k * k % 4]) for k in range(60)]
    rows += [(60, None, None, "web"), (61, "", "en", "single")]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    manifest.write_manifest(docs, f"{tmp_path}/m", levels=levels)
    stored = manifest.read_manifest(spark, f"{tmp_path}/m")
    roots = {}
    for source in sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode())):
        roots[source] = tree_root([row_hash(k, s, lang, 5, text) for k, text, lang, s in rows if s == source])
    root = tree_root(list(roots.values()))
    altered = docs.withColumn("text", F.when(F.col("doc_id") == 7, "other").otherwise(F.col("text")))
    checked = {r.id: r for r in manifest.verify(altered, stored).collect()}
    assert len(checked) == len(rows)
    for k, text, lang, source in rows:
        r = checked[k]
        assert (r.leaf, r.subroot, r.root) == (row_hash(k, source, lang, 5, text), roots[source], root)
        assert r.verified == (r.folded_root == root) == (k != 7)
    few = manifest.verify(altered.filter("doc_id in (7, 8)"), stored).collect()
    assert {r.id: r.verified for r in few} == {7: False, 8: True}


def test_odd_rows(spark, make_docs, odd_rows, tmp_path):
    docs = make_docs(odd_rows)
    manifest.write_manifest(docs, f"{tmp_path}/m")
    stored = manifest.read_manifest(spark, f"{tmp_path}/m")
    checked = manifest.verify(docs, stored)
    assert checked.count() == len(odd_rows)
    assert checked.filter("not verified").count() == 0
    unknown = manifest.verify(make_docs([(99, "new"), (None, "changed")]), stored).collect()
    assert [(r.verified, r.leaf, r.root) for r in unknown] == [(False, None, None)] * 2
    none = docs.limit(0)
    manifest.write_manifest(none, f"{tmp_path}/none")
    assert manifest.verify(none, manifest.read_manifest(spark, f"{tmp_path}/none")).count() == 0
