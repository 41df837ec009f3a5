"""Moved middles against cuts made with a regular expression."""

import random
import re
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from roadsnap.llm import middle


def plain_version(k, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    drawn = sha256(f"1:{'' if k is None else k}".encode()).hexdigest()
    one, two, three, four = (int(drawn[8 * i : 8 * i + 8], 16) for i in range(4))
    low, high = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    p, m, s = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or re.search("<[PSM]>", text) or three % 100 >= 90:
        return len(units), "plain", None, None, text
    if four % 100 < 20:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_ranks():
    symbols = np.random.default_rng(3).integers(0, 4, 500).astype(np.uint8)
    matrix, places = middle.WaveletMatrix(symbols, 2), np.arange(501)
    for symbol in range(4):
        assert matrix.rank(symbol, places).tolist() == [int((symbols[:k] == symbol).sum()) for k in places]


def test_documents(make_docs, odd_rows):
    rnd = random.Random(2)
    parts = ["a", "Word", "Z", "<", "S>", "<M", ">", " ", "\n", "é", "日", "\U0001f600", "1", "|"]
    rows = [*odd_rows, (40, "has <S> in it"), (41, "no letters: 12 34"), (42, "日本" * 9)]
    rows += [(k, "".join(rnd.choices(parts, k=rnd.randrange(40)))) for k in range(100, 500)]
    moved = middle.move_middle(make_docs(rows))
    got = moved.withColumn("back", middle.restore(F.col("output"), F.col("form"))).collect()
    shown = sorted((repr(r.id), r.n, r.form, r.prefix_chars or 0, r.middle_chars or 0, r.output, r.back) for r in got)
    want = [(k, text or "", plain_version(k, text)) for k, text in rows]
    assert shown == sorted((repr(k), n, form, p or 0, m or 0, out, text) for k, text, (n, form, p, m, out) in want)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert middle.move_middle(make_docs(rows).limit(0)).count() == 0
