"""Personal data against Python's regular expressions. All personal data here is made up."""

import random
import re

from strandline.llm.personal_data import find_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, found):
    digits = [int(c) for c in found if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind != "phone" or 10 <= len(digits) <= 15


def spans(text):
    return sorted((m.start(), rank, kind, m.end()) for rank, (kind, p) in enumerate(PATTERNS.items())
                  for m in re.finditer(p, text or "") if passes(kind, m[0]))


def found(docs):
    return {r.doc_id: [tuple(s)[:4] for s in r.found if s.rank < 4] for r in find_personal_data(docs).collect()}


def test_spans_match_a_plain_search(spark):
    rng = random.Random(3)
    pieces = ["4111 1111 1111 1111", "4111-1111-1111-1112", "378282246310005", "+1 (672) 555-0196", "+49", "+",
              "a.b@c.example", "@", "x@y", "_z@q.w.e", "10.0.0.255", "1.2.3.4.5.6.7.8", "300.1.1.1", "001.2.3.4",
              " ", "  ", "-", ".", "(", ")", "7", "12", "é𝄞", "word", "\n", "99999999999999999999", "00000000000000"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(1, 12))) for _ in range(1_500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = found(docs)
    for i, text in enumerate(texts):
        assert got[i] == spans(text), text


def test_long_runs_and_odd_rows(spark, odd_docs, no_docs):
    long = ["1" * 200_000, "1 " * 100_000, "a" * 200_000 + "@", "+1" + "(" * 200_000, "1." * 50_000, "a.b@c.de " * 2_000]
    docs = spark.createDataFrame(list(enumerate(long)), "doc_id long, text string")
    assert {i: len(s) for i, s in found(docs).items()} == {0: 0, 1: 0, 2: 0, 3: 0, 4: 12_500, 5: 2_000}
    assert found(odd_docs) == {r.doc_id: spans(r.text) for r in odd_docs.collect()}
    assert find_personal_data(no_docs).count() == 0


def test_account_numbers_and_context(spark):
    texts = ["pay to GB82 WEST 1234 5698 7654 32 now", "GB83 WEST 1234 5698 7654 32", "my mail: a@b.example", "x a@b.example"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r.found for r in find_personal_data(docs).collect()}
    assert [(s.kind, s.start, s.end) for s in rows[0]] == [("iban", 7, 34)] and not rows[1]
    assert rows[2][0].score > rows[3][0].score
