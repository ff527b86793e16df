"""Exact deduplication against a minimal perfect hash of the digests already held.

The index maps n distinct digests to the slots 0 to n-1 without gaps or collisions. A
slot holds the full digest and the locator of its winner, the row that stays, so a lookup
is confirmed byte by byte and a text never seen cannot pass for a known one. Digests are
spread over shards; each shard's hash is built in one task from a bounded number of them.

The hash is a cascade of bit arrays: a digest that is alone at its place on a level stays
there, the others go to the next level. A slot number is the rank of its bit.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.llm.storage import written

SHARD_ENTRIES = 200_000  # expected digests in a shard, about 20 MB while it is built
GROUPS = "digest binary, keep_id long, group_size long"
NO_ID = -2**63  # stands for a null id


def _places(words: np.ndarray, level: int, size: int) -> np.ndarray:
    h = np.full(len(words), (level * 2 + 1) * 0x9E3779B97F4A7C15 % 2**64, "u8")
    for k in range(words.shape[1]):
        h = (h ^ words[:, k]) * np.uint64(0xFF51AFD7ED558CCD)
        h ^= h >> np.uint64(32)
    return (h % np.uint64(size)).astype("i8")


def _words(digests) -> np.ndarray:
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 4)


class PerfectHash:
    """Minimal perfect hash of distinct 32-byte digests, given as rows of four words."""

    def __init__(self, words: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []  # bits, slot of each set bit
        self.n = 0
        while len(words):
            place = _places(words, len(self.levels), len(words))
            alone = np.bincount(place, minlength=len(words)) == 1
            self.levels.append((alone, self.n + np.cumsum(alone) - 1))
            self.n += int(alone.sum())
            words = words[~alone[place]]

    def slots(self, words: np.ndarray) -> np.ndarray:
        """The slot of each digest; a digest outside the set gets any slot, or -1."""
        out, left = np.full(len(words), -1, "i8"), np.arange(len(words))
        for level, (bits, slot) in enumerate(self.levels):
            place = _places(words[left], level, len(bits))
            found = bits[place]
            out[left[found]] = slot[place[found]]
            left = left[~found]
        return out


def normalised_digest(text) -> F.Column:
    """SHA-256 of a text with A-Z lower-cased, as hex; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase), 256)


def digest_groups(digests: DataFrame) -> DataFrame:
    """``digest, keep_id, group_size``: one row per distinct digest of ``doc_id, digest``.

    Each task reduces its own rows first, so a text that fills a third of the table
    reaches the shuffle as one row per task.
    """
    return digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"),
                                         F.count(F.lit(1)).alias("group_size"))


def build_index(groups: DataFrame, shards: int) -> DataFrame:
    """``shard, digests, keep_ids, sizes``: one row per shard, entries in slot order."""
    def build(rows: pd.DataFrame) -> pd.DataFrame:
        words = _words(rows["digest"])
        order = np.empty(len(words), "i8")
        order[PerfectHash(words).slots(words)] = np.arange(len(words))
        return pd.DataFrame({
            "shard": rows["shard"].iloc[:1], "digests": [words[order].tobytes()],
            "keep_ids": [rows["keep_id"].to_numpy("i8")[order].tobytes()],
            "sizes": [rows["group_size"].to_numpy("i8")[order].tobytes()]})

    return written(_sharded(groups, shards).groupBy("shard").applyInPandas(
        build, "shard int, digests binary, keep_ids binary, sizes binary"), "digest-index")


def _sharded(groups: DataFrame, shards: int) -> DataFrame:
    return groups.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int"))


def merge_groups(index: DataFrame, arriving: DataFrame, shards: int) -> DataFrame:
    """The groups of the index with ``arriving`` groups looked up in it.

    A member joins the group in its slot, whose winner is then the larger id; a digest
    that is not in its slot, byte by byte, forms a group of its own.
    """
    def look_up(held: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(held):
            slots = np.frombuffer(held["digests"].iloc[0], "<u8").reshape(-1, 4)
            keep = np.frombuffer(held["keep_ids"].iloc[0], "i8").copy()
            sizes = np.frombuffer(held["sizes"].iloc[0], "i8").copy()
            if len(new):
                words = _words(new["digest"])
                slot = PerfectHash(slots).slots(words)
                member = (slot >= 0) & (slots[slot] == words).all(1)
                at = slot[member]
                keep[at] = np.maximum(keep[at], new["keep_id"].to_numpy("i8")[member])
                sizes[at] += new["group_size"].to_numpy("i8")[member]
                new = new[~member]
            raw = slots.tobytes()
            out.append(pd.DataFrame({"digest": [raw[k:k + 32] for k in range(0, len(raw), 32)],
                                     "keep_id": keep, "group_size": sizes}))
        out.append(new[["digest", "keep_id", "group_size"]])
        return pd.concat(out)

    return index.groupBy("shard").cogroup(_sharded(arriving, shards).groupBy("shard")).applyInPandas(
        look_up, GROUPS)


def deduplicate(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical after lower-casing A-Z only; a null text equals an
    empty one. Of equal texts the row with the largest id stays. Rows that repeat the
    winning id are all marked kept. A row without an id loses to every other; where a text
    has only such rows all are kept, with a null ``keep_id``. Other columns are ignored; an
    empty table gives no rows.

    The corpus is taken as two deliveries, split by a hash of the id: the first fills the
    index, the second is looked up in it. Callers with an index of earlier deliveries use
    ``build_index`` and ``merge_groups`` directly.
    """
    digests = written(docs.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("doc_id"),
        F.unhex(normalised_digest(F.col(text_column))).alias("digest")), "digests")
    first = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    shards = 1 + digests.count() // SHARD_ENTRIES
    index = build_index(digest_groups(digests.where(first)), shards)
    groups = merge_groups(index, digest_groups(digests.where(~first)), shards)
    return digests.join(groups, "digest").select(
        *(F.nullif(F.col(c), F.lit(NO_ID)).alias(c) for c in ("doc_id", "keep_id")), "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
