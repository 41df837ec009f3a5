"""Exact copies, near copies and repeated passages against plain versions."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
import xxhash

from roadsnap.functions import joins
from roadsnap.llm import exact_dedup, simhash, substring_dedup

UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


@pytest.mark.parametrize("hot", [2, 1000])
def test_equal_texts_keep_the_largest_id(make_docs, odd_rows, monkeypatch, hot):
    monkeypatch.setattr(joins, "HOT", hot)
    rows = [*odd_rows, *((k, "Éa hot text") for k in range(100, 400)), (500, "éa hot text")]
    groups = defaultdict(list)
    for k, text in rows:
        groups[(text or "").translate(UPPER)].append(k)
    want = Counter()
    for text, ids in groups.items():
        best = max((k for k in ids if k is not None), default=None)
        want.update((k, best, len(ids), k == best, hashlib.sha256(text.encode()).hexdigest()) for k in ids)
    docs = make_docs(rows).repartition(7)
    assert Counter(map(tuple, exact_dedup.exact_duplicates(docs).collect())) == want
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.text or "").translate(UPPER) for r in left.collect()) == sorted(groups)


def test_equal_texts_can_keep_the_smallest_id(make_docs):
    docs = make_docs([(3, "a"), (1, "A"), (2, "b")])
    assert {r.doc_id: r.keep_id for r in exact_dedup.exact_duplicates(docs, keep="smallest").collect()} == {1: 1, 2: 2, 3: 1}
    with pytest.raises(ValueError):
        exact_dedup.exact_duplicates(docs, keep="first")


def _print(text):
    words = (text or "").translate(UPPER).encode().split()
    if not words:
        return 0
    runs = [words[k : k + 3] for k in range(len(words) - 2)] or [words]
    hashes = [xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


@pytest.mark.parametrize("hot", [20, 1000])
def test_near_copies_against_all_pairs(make_docs, odd_rows, monkeypatch, hot):
    monkeypatch.setattr(joins, "HOT", hot)
    rnd = random.Random(3)
    rows = list(odd_rows)
    for k in range(30):
        words = [rnd.choice("abcdefghijklmnopqrstuvwxyz") * rnd.randint(1, 3) for _ in range(150)]
        for c in range(4):
            words[rnd.randrange(150)] = f"new{c}"
            rows.append((1000 + 10 * k + c, " ".join(words)))
    prints = [_print(t) for _, t in rows]
    root = list(range(len(rows)))
    for _ in rows:
        for i in range(len(rows)):
            for j in range(len(rows)):
                if (prints[i] ^ prints[j]).bit_count() <= 3:
                    root[i] = root[j] = min(root[i], root[j])
    ids = defaultdict(list)
    for i, (k, _) in enumerate(rows):
        ids[root[i]].append(k)
    want = Counter((rows[i][0], prints[i], min((k for k in ids[root[i]] if k is not None), default=None)) for i in range(len(rows)))
    assert max(map(len, ids.values())) > 2
    docs = make_docs(rows)
    got = simhash.near_duplicates(docs).select("id", "fingerprint", "component_id").collect()
    assert Counter((r.id, r.fingerprint % 2**64, r.component_id) for r in got) == want
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(ids)


def test_pairs_within_any_distance(spark):
    rnd = random.Random(1)
    values = [rnd.getrandbits(64) for _ in range(20)]
    values += [v ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(1, 6))) for v in values for _ in range(5)]
    signed = sorted({v - 2**64 if v >> 63 else v for v in values})
    given = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for bits, segments in ((3, 2), (5, 4), (4, 2)):
        want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= bits}
        assert {tuple(r) for r in simhash.near_pairs(given, bits, segments).collect()} == want


def test_pairs_are_found_without_a_broadcast(spark, tmp_path):
    # Of stored fingerprints Spark knows the size, and takes their many probes for as small.
    spark.range(2000).selectExpr("xxhash64(id) fingerprint").write.parquet(str(tmp_path / "prints"))
    pairs = simhash.near_pairs(spark.read.parquet(str(tmp_path / "prints")))
    pairs.collect()
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def _without_repeats(rows, width):
    texts = [(t or "").encode().split() for _, t in rows]
    seen = Counter(tuple(t[k : k + width]) for t in texts for k in range(len(t) - width + 1))
    for (doc, _), t in zip(rows, texts):
        gone = {k + i for k in range(len(t) - width + 1) if seen[tuple(t[k : k + width])] > 1 for i in range(width)}
        yield doc, len(t), len(gone), b" ".join(w for i, w in enumerate(t) if i not in gone).decode()


@pytest.mark.parametrize("group", [1, 2000])
@pytest.mark.parametrize("width", [35, 20, 5])
def test_repeated_passages_against_all_windows(make_docs, odd_rows, monkeypatch, width, group):
    monkeypatch.setattr(substring_dedup, "GROUP", group)
    rnd = random.Random(width)
    text = lambda n: " ".join(str(rnd.randrange(300)) for _ in range(n))
    shared = [text(n) for n in (width - 1, width, width + 1, 60, 200)]
    rows = [r for r in odd_rows if r[0] not in (6, 7)]
    rows += [(100 + k, " ".join([text(rnd.randrange(80)), rnd.choice(shared), text(rnd.randrange(9)), rnd.choice(shared)]))
             for k in range(60)]
    rows += [(300, "la " * 100), (301, "so la " * 50), (302, "la " * width)]
    got = substring_dedup.remove_repeats(make_docs(rows), width)
    assert Counter(map(tuple, got.collect())) == Counter(_without_repeats(rows, width))


def test_empty_tables(make_docs):
    empty = make_docs([(1, "a")]).limit(0)
    assert exact_dedup.exact_duplicates(empty).count() == 0
    assert exact_dedup.drop_exact_duplicates(empty).count() == 0
    assert simhash.drop_near_duplicates(empty).count() == 0
    assert substring_dedup.remove_repeats(empty).count() == 0
