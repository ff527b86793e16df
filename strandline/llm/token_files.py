"""Token ids in fixed-width bit packing, with block offsets for random access.

A file holds, little-endian throughout:

    blocks      BLOCK ids each (the last one fewer), every id in the minimum number of
                bits that the vocabulary needs, lowest bit first, each block from a byte
    documents   per document: its id and its number of ids, as signed 64-bit integers
    offsets     per block: where it begins, as an unsigned 64-bit integer
    footer      MAGIC, bits per id, ids, documents, blocks, each 8 bytes

Files follow one another in ascending document order; the table of files that
``write_token_files`` returns says how many ids lie before each.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.llm.storage import new_file, open_input, open_output, written
from strandline.llm.tokens import id_bytes, text_encoder
from strandline.session import new_run_folder

BLOCK = 1 << 16
MAGIC = int.from_bytes(b"ID-BITS1", "little")
FOOTER = 40


def bits_needed(vocabulary: int) -> int:
    """Bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    each = (ids.astype("<u4")[:, None] >> np.arange(bits, dtype="u4")) & 1
    return np.packbits(each.astype("u1"), bitorder="little").tobytes()


def unpack(data: bytes, bits: int, n: int) -> np.ndarray:
    """The ``n`` ids that ``pack`` wrote, as unsigned 32-bit integers."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", n).astype("<u4")
    each = np.unpackbits(np.frombuffer(data, "u1"), count=n * bits, bitorder="little")
    return (each.reshape(n, bits).astype("<u4") << np.arange(bits, dtype="u4")).sum(1, dtype="<u4")


class TokenFileWriter:
    """Writes the ids of one document after another; one block is held at a time."""

    def __init__(self, out, bits: int):
        self.out, self.bits = out, bits
        self.waiting, self.n_waiting = [], 0
        self.offsets, self.documents, self.at, self.n_ids = [], [], 0, 0

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.documents.append((doc_id, len(ids)))
        self.n_ids += len(ids)
        while len(ids):
            now = ids[:BLOCK - self.n_waiting]
            self.waiting.append(now)
            self.n_waiting += len(now)
            ids = ids[len(now):]
            if self.n_waiting == BLOCK:
                self._flush()

    def _flush(self) -> None:
        if self.n_waiting:
            data = pack(np.concatenate(self.waiting), self.bits)
            self.out.write(data)
            self.offsets.append(self.at)
            self.at += len(data)
            self.waiting, self.n_waiting = [], 0

    def close(self) -> None:
        self._flush()
        self.out.write(np.array(self.documents, "<i8").reshape(-1, 2).tobytes())
        self.out.write(np.array(self.offsets, "<u8").tobytes())
        self.out.write(np.array([MAGIC, self.bits, self.n_ids, len(self.documents),
                                 len(self.offsets)], "<u8").tobytes())
        self.out.close()


class TokenFile:
    """Random access to the ids of one file."""

    def __init__(self, source):
        self.source = source
        end = source.size() - FOOTER
        magic, self.bits, self.n_ids, docs, blocks = np.frombuffer(
            source.read_at(FOOTER, end), "<u8").tolist()
        if magic != MAGIC:
            raise ValueError("not a token file, or a cut one")
        self.end = end - 8 * blocks - 16 * docs
        tail = source.read_at(end - self.end, self.end)
        self.documents = np.frombuffer(tail, "<i8", 2 * docs).reshape(-1, 2)
        self.offsets = np.frombuffer(tail, "<u8", blocks, 16 * docs).tolist()

    def block(self, number: int) -> np.ndarray:
        """The ids of one block."""
        start = self.offsets[number]
        stop = self.offsets[number + 1] if number + 1 < len(self.offsets) else self.end
        n = min(BLOCK, self.n_ids - number * BLOCK)
        return unpack(self.source.read_at(stop - start, start), self.bits, n)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``; reads only the blocks that hold them."""
        first = start // BLOCK
        blocks = [self.block(k) for k in range(first, -(-stop // BLOCK))]
        return np.concatenate([np.zeros(0, "<u4"), *blocks])[start - first * BLOCK:stop - first * BLOCK]


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int = 2, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Encode all documents into files in ascending order of their ids.

    Each partition of an id range writes one file. Returns ``file, part, base, n_ids``:
    ``base`` is the number of ids in all files before it.

    ``end_id`` closes every document; a null or empty text is that id alone. A row with a
    null id comes first, under the smallest 64-bit integer. Rows that repeat an id follow
    one another. An empty table gives no files.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "token-files")
    end = id_bytes([end_id])

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, writer, file = text_encoder(tokenizer), None, None
        part = TaskContext.get().partitionId()
        for batch in batches:
            if writer is None and len(batch):
                file = new_file(folder, f"part-{part:06d}", ".ids")
                writer = TokenFileWriter(open_output(file), bits_needed(encoder.vocabulary))
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                writer.add(doc_id, np.frombuffer(encoder.encode(text) + end, "<u4"))
        if writer is not None:
            writer.close()
            yield pd.DataFrame({"file": [file], "part": [part], "n_ids": [writer.n_ids]})

    ordered = (docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(-2**63)).alias("doc_id"),
                           F.col(text_column).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    files = written(ordered.mapInPandas(write, "file string, part int, n_ids long"), "token-file-list")
    rows, base = [], 0
    for file, part, n_ids in sorted(files.collect(), key=lambda r: r.part):  # one row per file
        rows.append((file, part, base, n_ids))
        base += n_ids
    return spark.createDataFrame(rows, "file string, part int, base long, n_ids long")


def read_documents(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, read from its file.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the unsigned
    checksum of its ids as little-endian unsigned 32-bit integers. Blocks are read one at
    a time, so a file of any size fits.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, base in zip(batch["file"], batch["base"]):
                with open_input(file) as source:
                    tokens = TokenFile(source)
                    sizes = tokens.documents[:, 1]
                    stops = np.cumsum(sizes)
                    sums, ids, first = [], np.zeros(0, "<u4"), 0
                    for start, stop in zip((stops - sizes).tolist(), stops.tolist()):
                        crc = 0
                        while start < stop:
                            if start >= first + len(ids):
                                first = start // BLOCK * BLOCK
                                ids = tokens.block(start // BLOCK)
                            now = ids[start - first:stop - first]
                            crc = zlib.crc32(now.data, crc)
                            start += len(now)
                        sums.append(crc)
                    yield pd.DataFrame({"doc_id": tokens.documents[:, 0], "start": base + stops - sizes,
                                        "n_tokens": sizes, "ids_crc32": sums})

    n = max(1, files.count())
    return files.select("file", "base").repartition(n).mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")
