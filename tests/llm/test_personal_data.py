"""Personal data against the plain patterns, and what the field adds."""

import random
import re

from roadsnap.llm import personal_data as P


def _plain(text):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        found += [("ip", *m.span())] if all(int(p) <= 255 for p in m[0].split(".")) else []
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        total = sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])
        found += [("card", *m.span())] if 16 <= len(digits) <= 19 and total % 10 == 0 else []
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        found += [("phone", *m.span())] if 8 <= sum(c.isdigit() for c in m[0]) <= 15 else []
    return found


def test_patterns_on_random_texts():
    # made-up addresses and numbers among random characters
    parts = [*"01234567890123456789@@..-- ++()ab%é\n", "4539148803436467", "x@y.z", "1.2.3.4", "192.168.1.1", "+1 (706) 555-0138"]
    rnd = random.Random(11)
    for _ in range(20_000):
        text = "".join(rnd.choices(parts, k=rnd.choice([4, 20, 60])))
        assert P.pattern_spans(text) == _plain(text)


def test_long_unbroken_texts_take_no_time():
    for text in ("a" * 300_000, "1" * 300_000, "a." * 150_000, "@" * 300_000, "+1" * 150_000):
        assert P.pattern_spans(text) == []
        P.build_graph(text, [])


def test_repeated_numbers_get_the_same_label(spark, make_docs, odd_rows):
    # made-up contact lines; every number is invented
    rnd = random.Random(1)
    line = lambda a, b: f"Call +1 ({a}) 555-{b} now or write to p{b}@example.com. Version {a}."
    docs = make_docs([(k, line(rnd.randrange(200, 999), rnd.randrange(1000, 9999))) for k in range(300)])
    field = P.learn_field(docs)
    text = "Call +1 (706) 555-0138 today. Later, 555-0138 is busy; version 706 is out."
    base = P.pattern_spans(text)
    assert [text[s:e] for _, s, e in P.added_spans(text, base, field)] == ["555-0138"]
    assert P.added_spans("Call 706-555-0138 today. Later, 706-555-0138 is busy.", [], field) == [("phone", 5, 17), ("phone", 32, 44)]
    rows = [*odd_rows, (80, text), (81, "Nothing here but 12 eggs and 555-0138.")]
    got = P.find_personal_data(make_docs(rows), field).collect()
    assert len(got) == len(rows)
    by_id = {r.id: r for r in got}
    assert by_id[80].spans == "phone:5:22,phone:37:45" and by_id[80].base_spans == "phone:5:22" and by_id[80].n_phone == 1
    assert by_id[81].spans == "" and by_id[1].n_email == 0


def test_data_that_no_pattern_finds(make_docs):
    # made-up orders; every number and address is invented
    rnd = random.Random(3)
    number = lambda n: "".join(rnd.choices("0123456789", k=n))
    card = lambda: next(c for c in iter(lambda: "4" + number(15), None) if P.luhn(c))
    other = lambda: next(c for c in iter(lambda: "4" + number(15), None) if not P.luhn(c))
    docs = make_docs([(k, f"Card {card()} paid order {other()} of 2023 with 12 or {number(5)} parts, version 1.{k % 9}. "
                          f"Call +1 (706) 555-{number(4)} or write to a{k}@example.com from 10.0.0.{k % 250}.") for k in range(300)])
    texts = ["Pay with 4539/1488/0343/6467 today.", "In 2023 and again in 2023 we had 12 parts, then 12 more.",
             "Order 4539148803436468 is late."]
    assert not any(P.pattern_spans(t) for t in texts)
    got = P.find_personal_data(make_docs(list(enumerate(texts))), P.learn_field(docs)).collect()
    assert {r.id: r.spans for r in got} == {0: "card:9:28", 1: "", 2: ""}


def test_no_documents(make_docs):
    empty = make_docs([(1, "a")]).limit(0)
    assert P.find_personal_data(empty, P.learn_field(empty)).count() == 0
