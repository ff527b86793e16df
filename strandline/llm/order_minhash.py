"""Near-duplicate documents by order MinHash, verified by banded alignment.

MinHash keeps which word k-mers two texts share; order MinHash also keeps in which order
they come, and so follows the edit similarity of the texts. A sketch takes the ``PICKS``
k-mers with the least hashes, in the order of the text. K-mers that come again are told
apart by the number of their occurrence. Texts that agree in a sketch, or in two sketches
next to each other, share a key and are compared with the shortest text of that key, so a
group of thousands of copies gives thousands of pairs, not millions.

The shortest text of a key can be an unrelated one that has a long passage in common with the
others. Where the texts of a key are not all in one class after that, they are sketched again
by rarity: first only the k-mers that few of them have, then also those that more have, and
so on. What a whole family of texts shares no longer hides what two near-duplicates in it
share, and k-mers that no other text has don't dilute it. The number of pairs to compare
grows with the texts, not with the square of a family.

Each candidate pair is aligned within a band around the diagonal. Its similarity is the
share of k-mers that the alignment keeps: those in unbroken matched runs, over all k-mers
of both texts. Verified pairs are joined into classes by connected components.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandline.llm.storage import written
from strandline.operators.identity import star_components
from strandline.session import new_run_folder

KMER = 5
SIMILARITY = 0.8
SKETCHES = 12
PICKS = 2
RARITY = 4  # each level of rarity takes k-mers that so many times more texts have
MAX_WORDS = 200_000  # words a process remembers
_WORDS = re.compile(r"\w+").findall
# Odd multipliers of the hash functions, one per sketch.
_SEEDS = (np.arange(1, SKETCHES + 1, dtype="u8") * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
_MIX = np.uint64(0xFF51AFD7ED558CCD)


class WordCodes(dict):
    """Word -> 32-bit hash, remembered within a process."""

    def __missing__(self, word: str) -> int:
        if len(self) > MAX_WORDS:
            self.clear()
        code = self[word] = crc32(word.encode("utf-8", "replace"))
        return code


_CODES = WordCodes()


def words_of(text: str | None) -> list[str]:
    """The lower-case words of a text without punctuation; none for a null text.

    A text of punctuation alone is taken by its runs of signs.
    """
    text = (text or "").lower()
    return _WORDS(text) or text.split()


def word_codes(words: list[str]) -> np.ndarray:
    """A hash per word."""
    return np.fromiter(map(_CODES.__getitem__, words), "u8", len(words))


def kmers(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every run of ``KMER`` words; a shorter text is one run."""
    k = min(KMER, max(1, len(codes)))
    out = np.zeros(max(0, len(codes) - k + 1), "u8")
    for i in range(k):
        out = (out ^ codes[i:len(codes) - k + 1 + i]) * _MIX
        out ^= out >> np.uint64(29)
    return out


def labelled_kmers(codes: np.ndarray) -> np.ndarray:
    """``kmers`` with the number of its occurrence mixed into each repeated one."""
    found = kmers(codes)
    order = np.argsort(found, kind="stable")
    ranked = found[order]
    first = np.r_[True, ranked[1:] != ranked[:-1]][:len(ranked)]
    if not first.all():
        starts = np.flatnonzero(first)
        number = np.arange(len(ranked)) - np.repeat(starts, np.diff(np.r_[starts, len(ranked)]))
        found[order] = ranked + number.astype("u8") * _SEEDS[-1]
    return found


def sketches(found: np.ndarray) -> np.ndarray:
    """``SKETCHES`` signed 64-bit keys, each of ``PICKS`` of the given k-mers in their order."""
    if not len(found):
        return np.zeros(SKETCHES, "i8")
    h = (found[None, :] ^ _SEEDS[:, None]) * _MIX
    h ^= h >> np.uint64(32)
    h *= _SEEDS[:, None]
    picks = min(PICKS, len(found))
    least = np.argpartition(h, picks - 1, axis=1)[:, :picks] if picks < len(found) else np.tile(
        np.arange(picks), (SKETCHES, 1))
    least.sort(axis=1)
    key = _SEEDS.copy()
    for p in range(picks):
        key = (key ^ found[least[:, p]]) * _MIX
        key ^= key >> np.uint64(31)
    return key.view("i8")


def most_shared(a: np.ndarray, b: np.ndarray) -> float:
    """The most that ``aligned_similarity`` can be: shared k-mers in any order."""
    ka, na = np.unique(kmers(a), return_counts=True)
    kb, nb = np.unique(kmers(b), return_counts=True)
    _, i, j = np.intersect1d(ka, kb, assume_unique=True, return_indices=True)
    shared, total = np.minimum(na[i], nb[j]).sum(), na.sum() + nb.sum()
    return shared / (total - shared) if total > shared else 1.0


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Kept k-mers over all k-mers of the alignment with the fewest edits.

    The furthest reach of each diagonal is extended edit by edit. The band ends where more
    words are edited than texts of similarity ``least`` can differ in; the result is then 0.
    """
    if len(a) < KMER or len(b) < KMER:
        return float(np.array_equal(a, b))
    na, nb = len(a) - KMER + 1, len(b) - KMER + 1
    band = int((na + nb) * (1 - least) / (1 + least)) + 1
    if abs(na - nb) > band:
        return 0.0
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    head = int(differ[0]) if len(differ) else n
    differ = np.flatnonzero(a[::-1][:n - head] != b[::-1][:n - head])
    tail = int(differ[0]) if len(differ) else n - head
    if head + tail == n and len(a) != len(b):  # one run of words was put in or taken out
        kept = max(0, head - KMER + 1) + max(0, tail - KMER + 1)
        return kept / (na + nb - kept)

    ends: dict[int, np.ndarray] = {}  # diagonal -> places in a where its run of matches ends

    def run_end(i: int, d: int) -> int:
        if d not in ends:
            low, high = max(0, -d), min(len(a), len(b) - d)
            apart = low + np.flatnonzero(a[low:high] != b[low + d:high + d])
            ends[d] = np.append(apart, high).astype("i4")
        return int(ends[d][ends[d].searchsorted(i)])

    # Diagonal -> furthest place in a, and the k-mers kept on the way there.
    reach = {0: (head, max(0, head - KMER + 1))}
    goal = len(b) - len(a)
    for edits in range(1, band + 2):
        if goal in reach and reach[goal][0] >= len(a):
            kept = reach[goal][1]
            return kept / (na + nb - kept)
        after = {}
        for d in range(-edits, edits + 1):
            if abs(d) > band or d > len(b) or -d > len(a):
                continue
            i, kept = max((i + (s >= 0), k) for s, (i, k) in (
                (s, reach[d + s]) for s in (-1, 0, 1) if d + s in reach))
            i = min(i, len(a), len(b) - d)
            stop = run_end(i, d) if i < min(len(a), len(b) - d) else i
            after[d] = (stop, kept + max(0, stop - i - KMER + 1))
        reach = after
    return 0.0


def text_sketches(texts: DataFrame) -> DataFrame:
    """``doc_id, body, size, keys`` of ``doc_id, text``: a digest of the words, their number, and the sketches."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies, sizes, keys = [], [], []
            for text in batch.column("text"):
                words = words_of(text.as_py())
                bodies.append(xxhash.xxh3_128_digest(" ".join(words).encode("utf-8", "replace")))
                sizes.append(len(words))
                keys.append(sketches(labelled_kmers(word_codes(words))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(bodies, pa.binary()), pa.array(sizes, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "body", "size", "keys"])

    return texts.mapInArrow(sketch, "doc_id long, body binary, size long, keys array<long>")


def key_members(keyed: DataFrame) -> DataFrame:
    """``key, a, b`` of ``key, rep, size``: every text with the shortest text of each key it has."""
    firsts = (keyed.groupBy("key").agg(F.min(F.struct("size", "rep")).alias("first"), F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > 1).select("key", F.col("first.rep").alias("a")))
    return (keyed.join(firsts, "key").where(F.col("rep") != F.col("a"))
            .select("key", "a", F.col("rep").alias("b")))


def sketch_keys(bodies: DataFrame) -> DataFrame:
    """``key, rep, size`` of ``rep, size, keys``: each sketch, and each two next to each other."""
    single = [F.xxhash64(F.lit(i), F.col("keys")[i]) for i in range(SKETCHES)]
    double = [F.xxhash64(F.lit(-1 - i), F.col("keys")[i], F.col("keys")[(i + 1) % SKETCHES])
              for i in range(SKETCHES)]
    return bodies.select("rep", "size", F.explode(F.array(*single, *double)).alias("key"))


def with_class(rows: DataFrame, classes: DataFrame, column: str) -> DataFrame:
    """``rows`` with the ``class_id`` of the text in ``column``, its own id when it has no class."""
    classes = classes.select(F.col("node").alias(column), "root")
    return rows.join(classes, column, "left").withColumn("class_id", F.coalesce("root", column)).drop("root")


def between_classes(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The ``a, b`` of ``pairs`` that are not in one class yet."""
    pairs = with_class(with_class(pairs, classes, "a").withColumnRenamed("class_id", "other"), classes, "b")
    return pairs.where(F.col("class_id") != F.col("other")).select("a", "b")


def undecided(members: DataFrame, classes: DataFrame) -> DataFrame:
    """``doc_id`` of the texts that share a key, as others than its first, with a text of another class."""
    members = with_class(members.select("key", "b"), classes, "b")
    mixed = (members.groupBy("key").agg(F.min("class_id").alias("least"), F.max("class_id").alias("most"))
             .where(F.col("least") != F.col("most")).select("key"))
    return members.join(mixed, "key").select(F.col("b").alias("doc_id")).distinct()


def rarity_sketches(found: np.ndarray, level: np.ndarray) -> set[tuple[int, int]]:
    """``(number of the sketch, key)`` of a text's k-mers up to each level of rarity."""
    return {key for top in np.unique(level) for key in enumerate(sketches(found[level <= top]).tolist())}


def rarity_keys(texts: DataFrame) -> DataFrame:
    """``key, rep, size`` of ``doc_id, text``: sketches of the k-mers that some other text has too.

    A text is sketched anew for every level of rarity that its k-mers reach.
    """
    def all_kmers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                found = labelled_kmers(word_codes(words_of(text.as_py()))).view("i8")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), pa.array(np.full(len(found), doc_id)), pa.array(np.arange(len(found)))],
                    ["kmer", "rep", "place"])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reps, sizes, numbers, keys = [], [], [], []
            for rep, size, shared in zip(*(batch.column(c) for c in ("rep", "size", "shared"))):
                found = shared.values
                made = rarity_sketches(found.field("kmer").to_numpy().view("u8"), found.field("level").to_numpy())
                reps += [rep.as_py()] * len(made)
                sizes += [size.as_py()] * len(made)
                numbers += [number for number, _ in made]
                keys += [key for _, key in made]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int64()) for x in (reps, sizes, numbers, keys)], ["rep", "size", "number", "sketch"])

    kmers = texts.select("doc_id", "text").mapInArrow(all_kmers, "kmer long, rep long, place long")
    holders = F.count(F.lit(1)).over(Window.partitionBy("kmer"))
    shared = (kmers.withColumn("holders", holders).where(F.col("holders") > 1)
              .withColumn("level", F.ceil(F.log(float(RARITY), "holders"))).groupBy("rep")
              .agg(F.sort_array(F.collect_list(F.struct("place", "kmer", "level"))).alias("shared")))
    sizes = texts.select(F.col("doc_id").alias("rep"), "size")
    return (shared.join(sizes, "rep").select("rep", "size", "shared")
            .mapInArrow(sketch, "rep long, size long, number long, sketch long")
            .select(F.xxhash64("number", "sketch").alias("key"), "rep", "size"))


def near_duplicate_links(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``a, b, similarity`` of ``pairs`` whose texts are similar enough."""
    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for a, b, x, y in zip(batch["a"], batch["b"], batch["x"], batch["y"]):
                x, y = word_codes(words_of(x)), word_codes(words_of(y))
                if most_shared(x, y) >= SIMILARITY and (s := aligned_similarity(x, y)) >= SIMILARITY:
                    out.append((a, b, s))
            yield pd.DataFrame(out, columns=["a", "b", "similarity"])

    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("x"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("y"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y")
            .mapInPandas(verify, "a long, b long, similarity double"))


def _classes(links: DataFrame) -> DataFrame:
    return star_components(links.select("a", "b"), new_run_folder(links.sparkSession, "near-duplicates"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, class_id, kept`` per row of ``docs``.

    ``class_id`` is the smallest id of the near-duplicates that the row belongs to, its own
    when it has none; the row with that id is kept. Words are compared in lower case and
    without regard to spacing and punctuation. Texts under five words are near-duplicates only when their
    words are equal, as null and empty texts are. Ids are non-negative. Rows that repeat an id
    stand for one document: it is compared by one of their texts, and copies of any of them
    join it. Rows without an id are not compared; they are kept and have no class. Other
    columns are ignored; an empty table gives no rows.

    Exact copies are reduced to one text before any comparison.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    texts = rows.where(F.col("doc_id").isNotNull())
    sketched = written(text_sketches(texts), "sketches")
    bodies = written(sketched.groupBy("body").agg(F.min("doc_id").alias("rep"), F.first("size").alias("size"),
                                                  F.first("keys").alias("keys")), "bodies")
    members = written(key_members(sketch_keys(bodies)), "key-members")
    links = written(near_duplicate_links(texts, members.select("a", "b").distinct()), "links")
    classes = _classes(links)

    sizes = bodies.select(F.col("rep").alias("doc_id"), "size")
    left = written(texts.join(undecided(members, classes), "doc_id").join(sizes, "doc_id")
                   .dropDuplicates(["doc_id"]), "undecided")
    pairs = key_members(rarity_keys(left)).select("a", "b").distinct()
    found = written(near_duplicate_links(left, between_classes(pairs, classes)), "links")
    if not found.isEmpty():
        classes = _classes(links.unionByName(found))
    bodies = (bodies.select("body", "rep").join(classes.withColumnRenamed("node", "rep"), "rep", "left")
              .select("body", F.coalesce("root", "rep").alias("class_id")))
    nameless = rows.where(F.col("doc_id").isNull()).select("doc_id", F.lit(None).cast("long").alias("class_id"))
    return sketched.select("doc_id", "body").join(bodies, "body").select("doc_id", "class_id").unionByName(
        nameless).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))
