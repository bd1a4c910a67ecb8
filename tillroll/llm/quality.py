"""Text quality by positive-unlabelled learning.

Trusted positives and unlabelled web text train a small network; nobody has to label
bad texts. The risk of the unseen negatives is the risk of the unlabelled text less the
share that positives have in it, the class prior. That difference is kept from going
below zero, which is where such models start to overfit.

The prior is estimated from the same two samples. A first network learns to tell
positives from unlabelled text. Above any of its scores there are at least as many
unlabelled texts as the positives among them, so the smallest ratio of the two shares
bounds the prior from above, and closely where bad texts hardly occur.

Features describe the form of a text only: kinds of characters, word lengths,
punctuation and repetition.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.texts import array_slices

# Training reads about this many texts of either kind, positive and unlabelled, at most; all texts are scored.
SAMPLE_ROWS = 20_000
# Assumed only to rank texts before the prior is known.
FIRST_PRIOR = 0.5
# A prior a little too low costs little; one a little too high lets bad text pass.
PRIOR_MARGIN = 0.97
HIDDEN = 16
STEPS = 400

_KINDS = {
    "digit": b"0123456789", "upper": bytes(range(65, 91)), "stop": b".!?", "comma": b",;:", "line": b"\n",
    "bar": b"|", "symbol": b"#$%&*+/<=>@[\\]^_`{}~", "quote": b"\"'()-", "space": b" \t\r\x0b\x0c",
}


def _sums(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum of each run of values; runs may be empty."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return total[starts + sizes] - total[starts]


def features(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text; an empty or null text has zeros."""
    texts = pc.fill_null(texts, "")
    size = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    start = np.cumsum(size) - size
    raw = np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8)
    columns = [np.log1p(size)]
    for members in _KINDS.values():
        table = np.zeros(256, bool)
        table[list(members)] = True
        columns.append(_sums(table[raw], start, size) / np.maximum(size, 1))
    found = pc.ascii_split_whitespace(texts)
    words = found.flatten()
    counts = pc.list_value_length(found).to_numpy(zero_copy_only=False).astype(np.int64)
    first, some = np.cumsum(counts) - counts, np.maximum(counts, 1)
    lengths = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.float64)
    codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    owner = np.repeat(np.arange(len(counts)), counts)
    again = np.concatenate([[False], (codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])])[: len(codes)]
    mean = _sums(lengths, first, counts) / some
    pairs, times = np.unique(owner * (codes.max(initial=0) + 1) + codes, return_counts=True)
    of = pairs // (codes.max(initial=0) + 1)
    distinct = np.bincount(of, minlength=len(counts))
    repeats = np.bincount(of, weights=times.astype(float) * (times - 1), minlength=len(counts))
    columns += [
        np.log1p(mean), np.sqrt(np.maximum(_sums(lengths**2, first, counts) / some - mean**2, 0)),
        _sums(lengths <= 3, first, counts) / some, _sums(again, first, counts) / some,
        np.log(np.maximum(distinct, 1)) / np.log(some + 1), np.sqrt(repeats / np.maximum(counts * (counts - 1.0), 1)),
    ]
    return np.column_stack(columns)


@dataclass
class Model:
    """A network with one hidden layer over standardised features."""

    centre: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability that a text is good."""
        return _probability(_forward(np.clip((rows - self.centre) / self.scale, -8, 8), self.weights)[1])


def _forward(rows: np.ndarray, weights: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(rows @ weights[0] + weights[1])
    return hidden, hidden @ weights[2] + weights[3]


def _probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -40, 40)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = STEPS) -> Model:
    """Minimise the non-negative unbiased risk with the logistic loss."""
    everything = np.concatenate([positive, unlabelled])
    centre, scale = everything.mean(axis=0), everything.std(axis=0) + 1e-6
    rows = np.clip((everything - centre) / scale, -8, 8)
    trusted = np.arange(len(rows)) < len(positive)
    rng = np.random.default_rng(8)
    weights = [
        rng.normal(0, 0.3, (rows.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.3, HIDDEN), np.zeros(1) + 1.0,
    ]
    moment, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    share = np.where(trusted, 1 / max(len(positive), 1), 1 / max(len(unlabelled), 1))
    for step in range(1, steps + 1):
        hidden, logit = _forward(rows, weights)
        p = _probability(logit)
        as_negative = share * np.logaddexp(0, logit)
        negative_risk = as_negative[~trusted].sum() - prior * as_negative[trusted].sum()
        # The slopes of the losses: p - 1 for a positive, p for a negative.
        slope = np.where(trusted, -prior * p, p) * share
        slope = np.where(trusted, prior * (p - 1) * share, 0) + slope if negative_risk >= 0 else -slope
        inner = np.outer(slope, weights[2]) * (1 - hidden**2)
        gradient = [rows.T @ inner, inner.sum(axis=0), hidden.T @ slope, np.array([slope.sum()])]
        for k, g in enumerate(gradient):
            g = g + 1e-5 * weights[k]
            moment[k] = 0.9 * moment[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g**2
            weights[k] = weights[k] - 0.03 * (moment[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-9)
    return Model(centre, scale, weights)


def class_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of positives in the unlabelled texts, judged on the half of either sample that a first network has not seen."""
    halves = lambda rows: (rows[::2], rows[1::2]) if len(rows) > 1 else (rows, rows)
    (seen_positive, positive), (seen, unlabelled) = halves(positive), halves(unlabelled)
    model = fit(seen_positive, seen, FIRST_PRIOR)
    good, every = np.sort(model.score(positive)), np.sort(model.score(unlabelled))
    above = lambda scores: 1 - np.searchsorted(scores, good) / len(scores)
    # Small shares are uncertain; what chance may add to them is added to the ratio.
    doubt = np.sqrt(np.log(20) / 2) * (len(good) ** -0.5 + len(every) ** -0.5)
    share = above(good)
    bound = (above(every) + doubt) / share
    best = bound.argmin()
    return float(np.clip(PRIOR_MARGIN * above(every)[best] / share[best], 0.01, 0.99))


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _features(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays([_as_lists(features(part)) for part in array_slices(texts)] or [pa.array([], pa.list_(pa.float64()))])


def _as_lists(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(rows.ravel()))


def _sampled(rows: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows at most, chosen by a hash of their ids."""
    spot = F.pmod(F.xxhash64("id"), F.lit(1 << 30))
    return rows.where(spot < int((1 << 30) * min(1.0, most / max(rows.count(), 1))))


def _to_numpy(texts: DataFrame) -> np.ndarray:
    rows = texts.select(_features(F.col("text")).alias("features")).toPandas()["features"]
    return np.stack(rows.to_numpy()) if len(rows) else np.zeros((0, 0))


def train(
    docs: DataFrame, labels: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text",
    label_column: str = "quality", sample_rows: int = SAMPLE_ROWS,
) -> Model | None:
    """Learn from the texts that ``labels`` marks as good (1) by id; other labels are not read.

    Only ids for which the condition ``learn`` holds are used: those marked as good
    are the trusted positives, and all of them the unlabelled texts. Of either kind
    about ``sample_rows`` are read at most, chosen by a hash of the id. Without
    positives there is no model. Null ids are not learned from.
    """
    known = labels.where((F.col(label_column) == 1) & learn).select(F.col(id_column).alias("id")).distinct()
    texts = docs.where(learn & F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # At most about ``sample_rows`` ids, so small enough to broadcast at any size of the corpus.
    trusted = F.broadcast(_sampled(known, sample_rows))
    positive, unlabelled = _to_numpy(texts.join(trusted, "id", "left_semi")), _to_numpy(_sampled(texts, sample_rows))
    return fit(positive, unlabelled, class_prior(positive, unlabelled)) if len(positive) else None


def quality(text: Column, model: Model | None) -> Column:
    """The score of a text from 0 to 1, higher for better text; null and empty texts have one too, no model gives 0.5."""
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.score(features(part)) for part in array_slices(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return score(text)
