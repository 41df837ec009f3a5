import pytest

COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, "
           "id string, key long, row string, size string, label string, part int, target string")


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) or (doc_id, text, lang, source) rows,
    with further columns named like those that operators use inside."""

    def make(rows):
        full = [(*r, *(None,) * (4 - len(r)), len(r[1] or ""), "x", 1, "x", "x", "x", 1, "x") for r in rows]
        return spark.createDataFrame(full, COLUMNS)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up texts: nulls, blanks, ties, repeated rows and very long ones."""
    long = " ".join(f"word{k % 997}" for k in range(20_000))
    return [
        (1, None), (2, ""), (3, " \n\t "), (4, "One two three"), (5, "ONE two three"), (None, "one two three"),
        (6, long), (7, long + " end"), (7, long + " end"), (8, "x" * 50_000), (None, None), (9, "\x1cé ß\xa0ñ 日本 \U0001f600"),
    ]
