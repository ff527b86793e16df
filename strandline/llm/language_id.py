"""Language identification by compression.

Each language gets a raw-content Zstandard dictionary of sample texts. A text compresses
best with the dictionary of its own language, whose words it can refer to. Texts are
compressed in pieces, each on its own, so that a long text keeps leaning on the
dictionary rather than on itself; every piece of the whole text counts. Case, digits,
punctuation and spacing say little about a language and are levelled first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.llm.storage import map_batches

UNKNOWN = "und"
PIECE = 2048  # bytes compressed at a time
SHARPNESS = 40.0  # how fast the score rises with the relative margin
HAS_LETTER = regex.compile(r"\p{L}").search
# ASCII letters and all bytes of other characters stay; the rest becomes a space.
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def level_text(text: str) -> bytes:
    """Lower-case words in UTF-8, one space apart, without ASCII digits and punctuation."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(LETTERS).split())


def train_dictionaries(docs: DataFrame, examples: int = 400, excerpt: int = 400,
                       id_column: str = "doc_id", text_column: str = "text",
                       lang_column: str = "lang") -> dict[str, bytes]:
    """A dictionary per language found in ``docs``: about ``examples`` excerpts of
    ``excerpt`` characters each.

    This sample is all that reaches the driver. It is drawn evenly by a hash of the ids,
    from anywhere in the texts. Rows without a text or a language are left out; without
    any labelled row the result is empty.
    """
    labelled = docs.select(
        F.col(lang_column).alias("lang"), F.col(text_column).alias("text"),
        F.xxhash64(F.lit("excerpt"), F.col(id_column)).alias("draw"),
    ).where(F.col("lang").isNotNull() & (F.length("text") > 0))
    counts = labelled.groupBy("lang").count().collect()  # a row per language
    # The chances are part of the filter, so no text moves before it is drawn.
    drawn = F.lit(False)
    for lang, n in counts:
        drawn |= (F.col("lang") == lang) & (F.pmod("draw", F.lit(1_000_003)) < examples / n * 1_000_003)
    drawn = (labelled.where(drawn)
             .select("lang", "draw", F.substring(
                 "text", F.pmod("draw", F.greatest(F.length("text") - excerpt, F.lit(0)) + 1)
                 .cast("int") + 1, F.lit(excerpt)).alias("text")))
    texts: dict[str, dict[str, None]] = {}
    for lang, _, text in sorted(tuple(r) for r in drawn.collect()):
        texts.setdefault(lang, {})[text] = None  # copies add nothing
    return {lang: b" ".join(map(level_text, found)) for lang, found in texts.items()}


@lru_cache(maxsize=4)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]):
    made = []
    for lang, content in dictionaries:
        settings = zstandard.ZstdCompressionParameters.from_level(
            3, source_size=PIECE, dict_size=len(content), min_match=4, write_content_size=0,
            write_dict_id=0)
        data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(compression_params=settings)
        made.append((lang, zstandard.ZstdCompressor(
            dict_data=data, compression_params=settings).compress))
    return made


def classify(text: str | None, dictionaries: tuple[tuple[str, bytes], ...]) -> tuple[str, float, float]:
    """``(language, score, margin)`` of one text.

    ``margin`` is how much smaller the best encoding is than the second, relative to it;
    ``score`` turns the sizes of all encodings into a share from 0 to 1.
    """
    if not text or not dictionaries or not HAS_LETTER(text):
        return UNKNOWN, 0.0, 0.0
    levelled = level_text(text)
    pieces = [levelled[k:k + PIECE] for k in range(0, len(levelled), PIECE)]
    sizes = sorted((sum(len(compress(p)) for p in pieces), lang)
                   for lang, compress in _compressors(dictionaries))
    best = sizes[0][0]
    score = 1 / sum(math.exp(-SHARPNESS * (size - best) / best) for size, _ in sizes)
    margin = 1 - best / sizes[1][0] if len(sizes) > 1 else 1.0
    return sizes[0][1], score, margin


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], least_margin: float = 0.01,
                       id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score, margin, confident`` per row of ``docs``.

    ``lang_pred`` is the language whose dictionary gives the smallest encoding, ties to
    the first in alphabetical order. Where the margin to the second is below
    ``least_margin`` the answer is rejected: ``confident`` is false. Texts that are null
    or hold no letter are ``und`` with score 0, as is every text when there are no
    dictionaries. Repeated rows are judged alike, and so are rows without an id; other
    columns are ignored.
    """
    known = tuple(sorted(dictionaries.items()))

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [classify(t, known) for t in batch["text"]]
            out = pd.DataFrame(found, columns=["lang_pred", "score", "margin"])
            out.insert(0, "doc_id", batch["doc_id"])
            yield out.assign(confident=(out["margin"] >= least_margin) & (out["lang_pred"] != UNKNOWN))

    columns = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return map_batches(columns, predict, "lang_pred string, score double, margin double, confident boolean")
