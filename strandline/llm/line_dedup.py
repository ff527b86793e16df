"""Lines that many documents repeat, kept in one document only.

Licence notes, menus and cookie banners recur in thousands of documents. A line is known by
a 16-byte digest of its key: the line in lower case (A-Z only), without white space at its
ends. Most lines occur once, so two Bloom filters per slice of the digests sort those out: a
digest that the first filter, of lines seen once, already holds goes into the second, of
lines seen twice. Only what the second filter holds is counted exactly, which also drops its
false positives. Slices grow in number with the lines, not in size.

A line that comes in several documents of one batch is a repeat for certain. Its documents skip
the filters, so a line in a third of all documents never gathers in one slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.llm.storage import written

LEAST_LENGTH = 40  # code points of a key
LEAST_DOCUMENTS = 5
HOT_SHARE = 1000  # a line is hot when its documents are more than one in so many of all repeats
SLICE_LINES = 1 << 19
SLICE_BITS = 1 << 23  # 16 a line; each is held in a byte
WHITE_SPACE = " \t\n\v\f\r"
# What a row of the lines says: seen once in its batch, seen more often, or a note of the
# latter for the filters.
ONCE, REPEATED, NOTE = range(3)


def line_digest(line: str, least_length: int) -> bytes | None:
    """The digest of a line's key; none for a shorter key."""
    key = line.strip(WHITE_SPACE)
    if len(key) < least_length:
        return None
    return blake2b(key.encode("utf-8", "replace").lower(), digest_size=16).digest()


def long_lines(docs: DataFrame, least_length: int) -> DataFrame:
    """``digest, doc_id, seen`` for each different long line of every document."""
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            holders: dict[bytes, list[int]] = {}
            for row, text in enumerate(batch.column("text")):
                for digest in {line_digest(line, least_length) for line in (text.as_py() or "").split("\n")}:
                    if digest:
                        holders.setdefault(digest, []).append(row)
            repeated = [digest for digest, rows in holders.items() if len(rows) > 1]
            digests = [digest for digest, rows in holders.items() for _ in rows] + repeated
            rows = [row for rows in holders.values() for row in rows] + [None] * len(repeated)
            seen = [REPEATED if len(rows) > 1 else ONCE for rows in holders.values() for _ in rows]
            yield pa.RecordBatch.from_arrays(
                [pa.array(digests, pa.binary()), batch.column("doc_id").take(pa.array(rows, pa.int64())),
                 pa.array(seen + [NOTE] * len(repeated), pa.int32())], ["digest", "doc_id", "seen"])

    return docs.select("doc_id", "text").mapInArrow(lines, "digest binary, doc_id long, seen int")


class RepeatFilter:
    """Bloom filters of the digests seen once and of those seen twice."""

    def __init__(self) -> None:
        self.once = np.zeros(SLICE_BITS, bool)
        self.twice = np.zeros(SLICE_BITS, bool)

    @staticmethod
    def places(digests: list[bytes]) -> np.ndarray:
        """Three places in the filters per digest."""
        return np.frombuffer(b"".join(digests), "<u4").reshape(-1, 4)[:, 1:] % SLICE_BITS

    def add(self, digests: list[bytes], repeated: np.ndarray) -> None:
        """Note digests; those ``repeated`` count as seen twice at once."""
        places = self.places(digests)
        _, first, number = np.unique(places, axis=0, return_inverse=True, return_counts=True)
        again = repeated | (number[first.ravel()] > 1) | self.once[places].all(axis=1)
        self.twice[places[again]] = True
        self.once[places] = True

    def suspects(self, digests: list[bytes]) -> np.ndarray:
        """Which digests may have been added more than once; never misses one that was."""
        return self.twice[self.places(digests)].all(axis=1)


def suspected_repeats(lines: DataFrame) -> DataFrame:
    """``digest, doc_id`` of all lines that other documents hold too, and of few others."""
    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, filters = [b for b in batches if b.num_rows], RepeatFilter()
        for batch in seen:
            filters.add(batch.column("digest").to_pylist(), batch.column("seen").to_numpy() == NOTE)
        for batch in seen:
            suspect = filters.suspects(batch.column("digest").to_pylist())
            suspect &= batch.column("seen").to_numpy() == ONCE
            yield batch.select(["digest", "doc_id"]).filter(pa.array(suspect))

    slices = lines.count() // SLICE_LINES + 1
    sifted = (lines.where(F.col("seen") != REPEATED).repartition(slices, "digest")
              .mapInArrow(sift, "digest binary, doc_id long"))
    return sifted.unionByName(lines.where(F.col("seen") == REPEATED).select("digest", "doc_id"))


def drop_repeated_lines(docs: DataFrame, least_length: int = LEAST_LENGTH,
                        least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped`` per row of ``docs`` (``doc_id``, ``text``).

    A line whose key has ``least_length`` code points and is found in ``least_documents``
    documents stays only in the one with the largest id, as often as it comes there. ``text``
    is what stays, ``n_lines`` the number of lines before. A null or empty text is one empty
    line. Each row counts as a document; rows that share the largest id all keep the line, and
    rows without an id keep it only if no holder has one. Other columns are ignored; an empty
    table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    suspects = written(suspected_repeats(written(long_lines(docs, least_length), "long-lines")), "repeats")
    common = written(suspects.groupBy("digest").agg(
        F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("keeper"))
        .where(F.col("documents") >= least_documents), "common-lines")
    # At most HOT_SHARE lines can be hot, so they are broadcast and gather in no task.
    hot = F.col("documents") * HOT_SHARE > suspects.count()
    hottest = F.broadcast(common.where(hot))
    repeats = suspects.join(hottest, "digest").unionByName(
        suspects.join(hottest, "digest", "left_anti").join(common.where(~hot), "digest"))
    losses = (repeats.where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
              .groupBy(F.col("doc_id").alias("loser")).agg(F.collect_set("digest").alias("lost")))

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, dropped = [], [], []
            for text, lost in zip(batch.column("text"), batch.column("lost")):
                lines = (text.as_py() or "").split("\n")
                lost = set(lost.as_py() or ())
                kept = [x for x in lines if line_digest(x, least_length) not in lost] if lost else lines
                texts.append("\n".join(kept))
                before.append(len(lines))
                dropped.append(len(lines) - len(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(before, pa.int64()),
                 pa.array(dropped, pa.int64())], ["doc_id", "text", "n_lines", "n_dropped"])

    return (docs.join(losses, F.col("doc_id").eqNullSafe(F.col("loser")), "left").select("doc_id", "text", "lost")
            .mapInArrow(rebuild, "doc_id long, text string, n_lines long, n_dropped long"))
