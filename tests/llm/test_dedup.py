"""Exact and near-duplicate detection against brute force."""

import hashlib
import random
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest

from strandline.llm import exact_dedup, order_minhash as om


def test_exact_groups(odd_docs, no_docs):
    groups = {}
    for r in odd_docs.collect():
        text = (r.text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
        groups.setdefault(hashlib.sha256(text.encode()).hexdigest(), []).append(r.doc_id)
    want = sorted((i, max(ids), len(ids), i == max(ids), h) for h, ids in groups.items() for i in ids)
    assert sorted(map(tuple, exact_dedup.deduplicate(odd_docs).collect())) == want
    assert exact_dedup.deduplicate(no_docs).count() == 0


def test_members_and_newcomers_over_many_shards(spark):
    def groups(numbers, keep):
        return spark.createDataFrame([(hashlib.sha256(str(n).encode()).digest(), keep + n, 2) for n in numbers],
                                     exact_dedup.GROUPS)
    index = exact_dedup.build_index(groups(range(500), 0), 7)
    merged = exact_dedup.merge_groups(index, groups(range(400, 900), 1_000), 7).collect()
    got = {bytes(r.digest): (r.keep_id, r.group_size) for r in merged}
    want = {hashlib.sha256(str(n).encode()).digest():
            (n + 1_000 * (n >= 400), 4 if 400 <= n < 500 else 2) for n in range(900)}
    assert len(merged) == 900 and got == want


def test_perfect_hash_is_minimal():
    words = np.random.default_rng(1).integers(0, 2**63, (5_000, 4)).astype("u8")
    words[:2_500, 0] = 7  # equal first words must not matter
    slots = exact_dedup.PerfectHash(words).slots(words)
    assert sorted(slots) == list(range(5_000))


def prose(rng, n):
    return [f"w{rng.randrange(3_000)}" for _ in range(n)]


def brute_similarity(a, b):
    """Kept k-mers of a longest common subsequence, by full dynamic programming."""
    k = om.KMER
    best = np.zeros((len(a) + 1, len(b) + 1), int)
    for i in range(len(a)):
        for j in range(len(b)):
            best[i + 1, j + 1] = best[i, j] + 1 if a[i] == b[j] else max(best[i, j + 1], best[i + 1, j])
    i, j, runs, run = len(a), len(b), [], 0
    while i and j:
        if a[i - 1] == b[j - 1]:
            i, j, run = i - 1, j - 1, run + 1
        else:
            runs, run = [*runs, run], 0
            i, j = (i - 1, j) if best[i - 1, j] >= best[i, j - 1] else (i, j - 1)
    kept = sum(max(0, r - k + 1) for r in [*runs, run])
    return kept / (len(a) + len(b) - 2 * k + 2 - kept)


@pytest.mark.parametrize("seed", range(60))
def test_alignment_matches_full_programming(seed):
    rng = random.Random(seed)
    a = prose(rng, rng.randrange(30, 200))
    b = list(a)
    for _ in range(rng.randrange(5)):
        at, n = rng.randrange(len(b)), rng.choice([0, 1, 1, 4])
        b[at:at + n] = prose(rng, rng.choice([0, 1, 1, 4]))
    want = brute_similarity(a, b)
    got = om.aligned_similarity(om.word_codes(a), om.word_codes(b))
    assert got == pytest.approx(want) if want >= om.SIMILARITY else got < om.SIMILARITY
    assert om.most_shared(om.word_codes(a), om.word_codes(b)) >= want - 1e-9


def test_near_copies_meet_and_others_stay_apart(spark):
    rng = random.Random(5)
    docs, want = [], {}
    line = prose(rng, 40)  # a passage that all documents share
    for group in range(40):
        base = prose(rng, rng.randrange(200, 500))
        first = len(docs)
        for copy in range(rng.choice([1, 2, 5]) if group else 150):
            words = list(base)
            for _ in range(copy and rng.randrange(3)):
                words[rng.randrange(len(words))] = "changed"
            want[len(docs)] = first
            docs.append((len(docs), " ".join(line + words).upper() if copy % 2 else " \n".join(line + words)))
    rows = om.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string").repartition(5)).collect()
    assert {r.doc_id: r.class_id for r in rows} == want
    assert all(r.kept == (r.doc_id == r.class_id) for r in rows)


def test_near_copies_in_a_family_with_a_long_shared_passage(spark):
    rng = random.Random(11)
    docs = []
    for share in (75, 80):
        passage = prose(rng, 3 * share)
        docs += [passage + prose(rng, 300 - 3 * share) for _ in range(60)]  # unrelated but for the passage
        for _ in range(150):
            words = passage + prose(rng, 300 - 3 * share)
            copy = list(words)
            for at in rng.sample(range(300), 6):
                copy[at] = "changed"
            docs += [words, copy]
    codes = [om.word_codes(d) for d in docs]
    runs = [set(om.labelled_kmers(c).tolist()) for c in codes]
    want = list(range(len(docs)))
    for b in range(len(docs)):
        for a in range(b):
            shared = len(runs[a] & runs[b])
            if (shared >= om.SIMILARITY * (len(runs[a]) + len(runs[b]) - shared)
                    and om.aligned_similarity(codes[a], codes[b]) >= om.SIMILARITY and want[a] != want[b]):
                low, high = sorted((want[a], want[b]))
                want = [low if c == high else c for c in want]
    assert len(set(want)) < len(docs) - 200
    rows = om.near_duplicates(spark.createDataFrame(
        [(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in rows} == dict(enumerate(want))


def linked(docs):
    """All pairs of texts that are similar enough, by comparing every text with every other."""
    codes = [om.word_codes(d) for d in docs]
    runs = [set(om.labelled_kmers(c).tolist()) for c in codes]
    return [(a, b) for b in range(len(docs)) for a in range(b)
            if len(runs[a] & runs[b]) >= om.SIMILARITY * len(runs[a] | runs[b])
            and om.aligned_similarity(codes[a], codes[b]) >= om.SIMILARITY]


def test_copies_around_the_wanted_similarity(spark):
    rng = random.Random(7)
    base, docs = prose(rng, 300), []
    for _ in range(160):  # from well above the wanted similarity to well below it
        words = list(base)
        for at in rng.sample(range(300), rng.randrange(2, 9)):
            words[at] = f"z{rng.randrange(10_000)}"
        docs.append(words)
    links = linked(docs)
    assert len(links) < 160 * 159 / 4
    rows = om.near_duplicates(spark.createDataFrame(
        [(i, " ".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")).collect()
    found = {r.doc_id: r.class_id for r in rows}
    assert sum(found[a] == found[b] for a, b in links) > 0.9 * len(links)


def test_pairs_to_compare_grow_with_a_family(spark):
    def pairs(n):
        rng = random.Random(n)
        core = prose(rng, 240)
        rows = [(i, " ".join(core + prose(rng, 60)), 300) for i in range(n)]
        texts = spark.createDataFrame(rows, "doc_id long, text string, size long")
        return om.key_members(om.rarity_keys(texts)).select("a", "b").distinct().count()
    assert pairs(800) < 5 * pairs(200) < 5 * 200 * om.SKETCHES


def test_near_duplicates_of_odd_rows(spark, odd_docs, no_docs):
    found = {r.doc_id: r.class_id for r in om.near_duplicates(odd_docs).collect()}
    assert len(found) == odd_docs.count()
    assert {i for i, c in found.items() if c == 0} == {0, 1, 12, 14}  # no words
    assert found[3] == 2 and found[6] == found[7] == 5
    rows = spark.createDataFrame([(None, "a b"), (2**60 + 3, "a b c"), (2**60 + 1, "A b, c"), (None, None)],
                                 "doc_id long, text string").coalesce(1)
    assert sorted(map(tuple, om.near_duplicates(rows).collect()), key=str) == [
        (2**60 + 1, 2**60 + 1, True), (2**60 + 3, 2**60 + 1, False), (None, None, True), (None, None, True)]
    assert om.near_duplicates(no_docs).count() == 0


def test_occurrences_and_order_count():
    a = om.word_codes("a b c d e f g h".split())
    assert (om.sketches(om.labelled_kmers(a)) == om.sketches(om.labelled_kmers(a.copy()))).all()
    assert len(set(om.labelled_kmers(om.word_codes(["x"] * 30)))) == 26
    back = np.concatenate([om.word_codes(prose(random.Random(1), 50)), om.word_codes(prose(random.Random(2), 50))])
    swapped = np.concatenate([back[50:], back[:50]])
    assert om.most_shared(back, swapped) > 0.9 > 0.6 > om.aligned_similarity(back, swapped)


def test_words_ignore_punctuation_unless_alone():
    assert om.words_of("A b, (C)... d-e\n") == ["a", "b", "c", "d", "e"]
    assert om.words_of("*** !!") == ["***", "!!"] and om.words_of(None) == []
