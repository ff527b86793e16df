"""Divergence of sources against the sums taken term by term."""

import random
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

import pytest

from strandline.llm import source_divergence as sd

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def brute(docs):
    """All rows for ``(lang, source, text)`` documents."""
    groups, documents = {}, {}
    for lang, source, text in docs:
        lang, source, text = lang or "", source or "", text or ""
        terms = [t.translate(str.maketrans(ascii_uppercase, ascii_lowercase)) for t in TERM.findall(text)]
        groups.setdefault(lang, {}).setdefault(source, Counter()).update(terms)
        documents.setdefault(lang, Counter()).update(set(terms))
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= 10]

        def rates(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 2) // total for t in kept}
        p = {s: rates(c) for s, c in sources.items()}
        q = rates(sum(sources.values(), Counter()))

        def f(x, y):
            return (x - y) ** 2 // (x + y)
        for s in sources:
            pairs = [(o, sum(f(p[s][t], p[o][t]) for t in kept)) for o in sources if o != s]
            terms = [(t, f(p[s][t], q[t])) for t in kept if sources[s][t] and p[s][t] > q[t]]
            for part, items in ("pair", pairs), ("term", terms):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, i, v, r) for r, (i, v) in enumerate(items[:10] if part == "term" else items, 1)]
    return sorted(out)


@pytest.mark.parametrize("cells, walk", [(1 << 22, 1 << 20), (600, 50)])
def test_divergence_matches_plain_sums(spark, monkeypatch, cells, walk):
    monkeypatch.setattr(sd, "BLOCK_CELLS", cells)
    monkeypatch.setattr(sd, "WALK", walk)
    monkeypatch.setattr(sd, "TASK_TERMS", 300)
    rng = random.Random(walk)
    letters = ["Été", "ß", "Ünit", "the", "Cat", "x", "naïve", "İ", "日本", "\x85"]
    words = [rng.choice(letters) + rng.choice("abcdefgh") + rng.choice("klmnop") for _ in range(150)]
    docs = []
    for i in range(400):
        source = f"s{int(rng.expovariate(0.5))}"
        common = words[:20] + words[10 * int(source[1:]):][:30]
        docs.append((rng.choice(["en", "de", None]), source, rng.choice([" ", "-", "1", "\n"]).join(rng.choices(common, k=30))))
    docs += [("en", None, None), ("en", "empty", ""), ("fr", "a", "seldom"), ("fr", "b", None), ("it", None, "alone")]
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs],
                                  "lang string, source string, text string, rank int, term string").repartition(5)
    want = brute(docs)
    assert len(want) > 300 and ("fr", "a", "pair", "b", 0, 1) in want
    assert sorted(map(tuple, sd.source_divergence(frame).collect())) == want


def test_no_documents(no_docs):
    assert sd.source_divergence(no_docs).count() == 0
