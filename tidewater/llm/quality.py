"""Document quality by regularised quadratic discriminant analysis.

Each text is described by a few transformed statistics (length, repetition,
letter case, symbols). Every class is a normal distribution over them whose
covariance is shrunk towards the pooled one and its own diagonal. The score of
a text is the probability of the good class, from the difference of the two
log densities; the Cholesky factors are computed once per model.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.bitfilter import flag_marked, mark_keys

from tidewater.llm.textarrays import text_bytes, word_hashes

STATISTICS = (
    "log_words", "distinct_share", "repeat_share", "upper_share", "symbol_share",
    "exclaim_share", "digit_share", "stop_share", "log_word_bytes", "line_share",
)

_GROUPS = {
    "letter": b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "symbol": b"#$%&*|~^<>{}[]\\_=+@/",
    "exclaim": b"!?",
    "digit": b"0123456789",
    "stop": b".,;:",
    "line": b"\n",
    "space": b" \t\n\v\f\r",
}
_MEMBER = np.zeros((256, len(_GROUPS)))
for _k, _bytes in enumerate(_GROUPS.values()):
    _MEMBER[list(_bytes), _k] = 1


def _statistics(texts: pa.Array) -> np.ndarray:
    data, bounds = text_bytes(texts)
    words, offsets = word_hashes(data, bounds)
    rows = len(bounds) - 1
    counts, distinct, repeats = np.zeros((rows, len(_GROUPS))), np.zeros(rows), np.zeros(rows)
    for i in range(rows):
        counts[i] = np.bincount(data[bounds[i] : bounds[i + 1]], minlength=256) @ _MEMBER
        own = words[offsets[i] : offsets[i + 1]]
        repeats[i] = np.count_nonzero(own[1:] == own[:-1])
        own = np.sort(own)
        distinct[i] = np.count_nonzero(own[1:] != own[:-1]) + bool(len(own))
    n = np.diff(offsets).astype(float)
    size = np.diff(bounds).astype(float)
    group = dict(zip(_GROUPS, counts.T))
    some, solid = np.maximum(n, 1), np.maximum(size - group["space"], 1)
    return np.column_stack([
        np.log1p(n),
        np.log1p(distinct) / np.log1p(some),
        np.sqrt(repeats / some),
        np.sqrt(group["upper"] / np.maximum(group["letter"], 1)),
        np.sqrt(group["symbol"] / solid),
        np.sqrt(group["exclaim"] / solid),
        np.sqrt(group["digit"] / solid),
        np.sqrt(group["stop"] / some),
        np.log1p((size - group["space"]) / some),
        np.sqrt(group["line"] / some),
    ])


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def text_statistics(texts: pa.Array) -> pa.Array:
    """The values named in ``STATISTICS`` for each whole text; a null text counts as empty."""
    found = _statistics(texts)
    return pa.ListArray.from_arrays(
        pa.array(np.arange(len(found) + 1) * len(STATISTICS), pa.int32()), pa.array(found.ravel())
    )


@dataclass(frozen=True)
class Discriminant:
    """A fitted two-class model: for class 0 and 1 its mean, whitening matrix and log weight."""

    means: tuple[np.ndarray, np.ndarray]
    whiten: tuple[np.ndarray, np.ndarray]
    log_weight: tuple[float, float]

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of ``x``."""
        log_density = [
            w - 0.5 * np.square((x - m) @ a.T).sum(axis=1)
            for m, a, w in zip(self.means, self.whiten, self.log_weight)
        ]
        return 1 / (1 + np.exp(np.clip(log_density[0] - log_density[1], -700, 700)))


def fit_discriminant(examples: DataFrame, shrinkage: float = 0.1, ridge: float = 1e-4) -> Discriminant | float:
    """Fit the model on all rows of ``examples`` (``statistics`` array, ``label`` 0 or 1).

    Spark computes the class sizes, means and covariances; only those reach
    the driver. ``shrinkage`` moves each class covariance towards the pooled
    one, and that towards its diagonal. Rows with a null or other label are
    ignored. With fewer than two rows of a class there is nothing to compare:
    the result is then the share of class 1 (0.5 without any rows), which
    :func:`quality_score` gives to every text.
    """
    k = len(STATISTICS)
    x = [F.col("statistics")[i] for i in range(k)]
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    rows = (
        examples.where(F.col("label").isin(0, 1))
        .groupBy("label")
        .agg(
            F.count("*").alias("n"),
            F.array(*[F.avg(c) for c in x]).alias("mean"),
            F.array(*[F.covar_pop(x[i], x[j]) for i, j in pairs]).alias("cov"),
        )
        .collect()
    )
    by = {int(r.label): r for r in rows}
    total = sum(r.n for r in rows)
    if any(c not in by or by[c].n < 2 for c in (0, 1)):
        return by[1].n / total if 1 in by else 0.0 if total else 0.5
    cov = {}
    for c, r in by.items():
        cov[c] = np.zeros((k, k))
        for (i, j), v in zip(pairs, r.cov):
            cov[c][i, j] = cov[c][j, i] = v
    pooled = sum(by[c].n * cov[c] for c in (0, 1)) / total
    target = (1 - shrinkage) * pooled + shrinkage * np.diag(np.diag(pooled))
    whiten, weight = [], []
    for c in (0, 1):
        factor = np.linalg.cholesky((1 - shrinkage) * cov[c] + shrinkage * target + ridge * np.eye(k))
        whiten.append(np.linalg.inv(factor))
        weight.append(float(np.log(by[c].n / total) - np.log(np.diag(factor)).sum()))
    return Discriminant(tuple(np.array(by[c].mean) for c in (0, 1)), tuple(whiten), tuple(weight))


def quality_score(statistics: Column, model: Discriminant | float) -> Column:
    """The probability (0 to 1) that a text with these statistics is of the good class."""
    if not isinstance(model, Discriminant):
        return F.lit(float(model))

    @F.arrow_udf(T.DoubleType())
    def score(values: pa.Array) -> pa.Array:
        flat = values.flatten().to_numpy(zero_copy_only=False)
        return pa.array(model.score(flat.reshape(-1, len(STATISTICS))))

    return score(statistics)


def train_quality(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
                  label: str = "quality") -> Discriminant | float:
    """Fit the model on the documents that ``labels`` marks.

    Rows join on ``doc_id``; a null id joins nothing, and a repeated label
    counts once. Only texts whose id has a label (and, by the fixed size of the bit
    filter, some others) are described.
    """
    marks = labels.select(F.col(doc_id).alias("id"), F.col(label).alias("label")).distinct()
    known = mark_keys(marks.select(F.col("id").cast("string")), "id")
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    texts = flag_marked(texts, F.col("id").cast("string"), known, "labelled").where("labelled")
    return fit_discriminant(texts.select("id", text_statistics("text").alias("statistics")).join(marks, "id"))
