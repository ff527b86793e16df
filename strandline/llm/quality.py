"""Quality scores by regularised quadratic discriminant analysis.

Each class of documents, good and poor, is a Gaussian over transformed statistics of the
text: the mix of its characters, and how much it repeats itself. The class
covariances are shrunk towards their diagonals, so that few labels suffice and no
statistic that hardly varies can upset them. A document's score comes from the difference
of the two log densities; the Mahalanobis distances use inverse Cholesky factors that are
computed once per model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.llm.storage import map_batches

SHRINKAGE = 0.1  # weight of the diagonal in a class covariance
FLOOR = 0.03  # least variance of a statistic

STATISTICS = ["word_length", "capitals", "digits", "marks", "symbols", "new_words", "new_lines"]
PROSE_WORDS = 20  # words of ordinary prose added to every text

# Classes of UTF-8 bytes: letters (with all bytes of non-ASCII characters), capitals,
# digits, marks of ordinary prose, other symbols.
_BYTES = np.zeros((256, 5))
for _b in range(256):
    _c = chr(_b)
    _BYTES[_b] = (_b > 127 or _c.isalpha(), _b < 128 and _c.isupper(), _b < 128 and _c.isdigit(),
                  _c in ".,;:!?'\"()-", _b < 128 and _c.isprintable() and not _c.isalnum()
                  and _c not in " .,;:!?'\"()-")


def text_statistics(text: str | None) -> list[float]:
    """The transformed statistics of one text, in the order of ``STATISTICS``.

    Rates go through logarithms, where they are closer to Gaussian. Each is reckoned as
    if some ordinary prose came with the text, so a short text, whose rates say little,
    lies near the middle; a null or empty text lies at it.
    """
    text = text or ""
    data = np.frombuffer(text.encode("utf-8", "replace"), "u1")
    letters, capitals, digits, marks, symbols = np.bincount(data, minlength=256) @ _BYTES
    words, lines = text.split(), text.split("\n")
    n, more = len(words), PROSE_WORDS
    return [
        float(np.log(x)) for x in (
            (letters + 5 * more) / (n + more),
            (capitals + 0.1 * more) / (letters + 5 * more),
            (digits + 0.05 * more) / (n + more),
            (marks + 0.15 * more) / (n + more),
            (symbols + 0.02 * more) / (n + more),
            (len(set(words)) + 0.9 * more) / (n + more),
            (len(set(lines)) + 10) / (len(lines) + 10),
        )]


@dataclass(frozen=True)
class QualityModel:
    """Per class (poor, good): mean, inverse Cholesky factor, and log density at the mean
    with the class's share of the labels."""

    means: np.ndarray
    factors: np.ndarray
    peaks: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The chance, from 0 to 1, that each row of statistics is of the good class."""
        logs = [peak - 0.5 * np.square((x - mean) @ factor.T).sum(1)
                for mean, factor, peak in zip(self.means, self.factors, self.peaks)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def fit_moments(moments: dict[int, tuple[float, np.ndarray, np.ndarray]]) -> QualityModel:
    """The model from each class's count, sums and sums of products.

    A class without labels takes the moments of both; without any labels all documents
    score one half.
    """
    d = len(STATISTICS)
    none = (0.0, np.zeros(d), np.zeros((d, d)))
    per_class = [moments.get(c, none) for c in (0, 1)]
    both = tuple(a + b for a, b in zip(*per_class))
    means, factors, peaks = [], [], []
    for n, sums, products in per_class:
        m, s, p = (n, sums, products) if n else both
        mean = s / max(m, 1)
        cov = p / max(m, 1) - np.outer(mean, mean)
        diagonal = np.diag(np.maximum(np.diag(cov), 0) + FLOOR)
        cov = (1 - SHRINKAGE) * (cov + FLOOR * np.eye(d)) + SHRINKAGE * diagonal
        lower = np.linalg.cholesky(cov)
        means.append(mean)
        factors.append(np.linalg.inv(lower))
        peaks.append(np.log((n + 1) / (both[0] + 2)) - np.log(np.diag(lower)).sum())
    return QualityModel(np.array(means), np.array(factors), np.array(peaks))


def document_statistics(docs: DataFrame, id_column: str = "doc_id",
                        text_column: str = "text") -> DataFrame:
    """``doc_id, x`` per row: the statistics of its whole text as an array."""
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "x": [text_statistics(t) for t in batch["text"]]})

    columns = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return map_batches(columns, measure, "x array<double>")


def train_quality(labelled: DataFrame) -> QualityModel:
    """Fit the model to all rows of ``labelled``, with ``x`` and ``label`` (1 good, 0 poor).

    Spark adds up the moments of each class; only those sums reach the driver. Rows with
    another label, or none, are left out.
    """
    d = len(STATISTICS)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    x = [F.col("x")[i] for i in range(d)]
    rows = (labelled.where(F.col("label").isin(0, 1)).groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.array(*(F.sum(c) for c in x)).alias("sums"),
        F.array(*(F.sum(x[i] * x[j]) for i, j in pairs)).alias("products"))).collect()
    moments = {}
    for row in rows:
        products = np.zeros((d, d))
        for (i, j), value in zip(pairs, row["products"]):
            products[i, j] = products[j, i] = value
        moments[int(row["label"])] = (float(row["n"]), np.array(row["sums"]), products)
    return fit_moments(moments)


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score, predicted`` per row of ``document_statistics``.

    ``score`` is the chance that a document is good; ``predicted`` is 1 from one half on.
    Empty texts and rows without an id are scored like others; repeated rows score alike.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.array(batch["x"].tolist()).reshape(-1, len(STATISTICS))
            s = model.score(x)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": s, "predicted": (s >= 0.5).astype("i4")})

    return map_batches(statistics.select("doc_id", "x"), score, "score double, predicted int")
