"""Repeated lines against a plain count over small documents."""

import random
from string import ascii_lowercase, ascii_uppercase

import numpy as np

from strandline.llm import line_dedup

SPACE = " \t\n\x0b\x0c\r"


def brute(docs, length=40, least=5):
    """``doc_id -> (text, lines, dropped)`` for documents with different ids."""
    def key(line):
        return line.strip(SPACE).translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    holders = {}
    for i, text in docs:
        for k in {key(x) for x in (text or "").split("\n")}:
            holders.setdefault(k, set()).add(i)
    out = []
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < length or len(holders[key(x)]) < least or max(holders[key(x)]) == i]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


def test_lines_match_a_plain_count(spark):
    rng = random.Random(3)
    pool = [f"  Line {n} É" + "x" * rng.choice([20, 29, 31, 60]) + "\t" for n in range(60)]
    hot = "this line stands in every document, more or less as it is"
    docs = [(2**60 + i, "\n".join([hot.upper() if i % 2 else hot] * (1 + i % 3) + rng.choices(pool, k=i % 9)
                                  + [f"a line of its own, of document number {i}"])) for i in range(300)]
    docs += [(1, None), (2, ""), (3, "\n\n"), (4, " " + hot), (5, "w " * 50_000)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(7)
    want = brute(docs)
    assert sum(r[3] for r in want) > 500
    assert sorted(map(tuple, line_dedup.drop_repeated_lines(frame).collect())) == want


def test_rows_that_share_or_lack_an_id(spark, odd_docs, no_docs):
    line = "the same long line of more than forty code points"
    rows = [(None, line), (None, line), (7, line), (7, line + "\nb"), (3, line + "\na"), (3, "other")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.text) for r in line_dedup.drop_repeated_lines(frame).collect()), key=str)
    assert got == sorted([(None, ""), (None, ""), (7, line), (7, line + "\nb"), (3, "a"), (3, "other")], key=str)
    nameless = spark.createDataFrame([(None, line)] * 6, "doc_id long, text string")
    assert {r.text for r in line_dedup.drop_repeated_lines(nameless).collect()} == {line}
    docs = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert sorted(map(tuple, line_dedup.drop_repeated_lines(odd_docs).collect())) == brute(docs)
    assert line_dedup.drop_repeated_lines(no_docs).count() == 0


def test_filters_miss_no_repeat():
    digests = [line_dedup.line_digest(f"{n:060}", 40) for n in range(20_000)]
    filters = line_dedup.RepeatFilter()
    filters.add(digests, np.zeros(20_000, bool))
    assert filters.suspects(digests).mean() < 0.01
    filters.add(digests[:100] + digests[100:200] * 2, np.zeros(300, bool))
    assert filters.suspects(digests[:200]).all() and filters.suspects(digests[200:]).mean() < 0.01
