"""Toxicity of texts by follow-the-regularised-leader logistic regression.

A text is the set of its hashed words, word pairs and skip-grams (pairs with a
word or two left out). Every feature has a learning rate of its own, which falls
with the gradients that it has seen, and an L1 penalty keeps the weight of most
features at exactly zero, so that the model is small enough to go to every task.

Labelled texts, up to a given number, are dealt at random into groups of bounded
size, each group trains a model in a single task, and the model used is the mean of
theirs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import array_slices, hash_words, mix, terms
from tillroll.session import discard, materialize

FEATURE_BITS = 20
# Words left out between the two words of a pair.
SKIPS = (0, 1, 2)
# About as many labelled texts as this are learned from at most, chosen by a hash of their ids.
LEARNED_TEXTS = 100_000
# One task learns from texts of about this many bytes, and from one text at least.
GROUP_BYTES = 32 << 20
PASSES = 3
RATE = 2.0
L1 = 8.0


def occurrences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every occurrence of a hashed feature: the text it is in, and the feature."""
    flat, counts = terms(texts)
    hashes = hash_words(flat)
    owner = np.repeat(np.arange(len(counts)), counts)
    found, of = [mix(np.full(len(hashes), 1, np.uint64), hashes)], [owner]
    for skip in SKIPS:
        first, second = slice(0, max(0, len(hashes) - skip - 1)), slice(skip + 1, None)
        same = owner[first] == owner[second]
        pair = mix(mix(np.full(int(same.sum()), 2 + skip, np.uint64), hashes[first][same]), hashes[second][same])
        found.append(pair)
        of.append(owner[first][same])
    return np.concatenate(of), (np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _distinct(owner: np.ndarray, spots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.unique((owner << FEATURE_BITS) + spots)
    return keys >> FEATURE_BITS, keys & ((1 << FEATURE_BITS) - 1)


def _probability(logit):
    return 1 / (1 + np.exp(-np.clip(logit, -35, 35)))


def fit(rows: list[np.ndarray], toxic: np.ndarray, passes: int = PASSES) -> np.ndarray:
    """Weights of all features, the last of them the bias, learned text by text."""
    size = (1 << FEATURE_BITS) + 1
    pull, energy = np.zeros(size), np.zeros(size)
    rng = np.random.default_rng(11)

    def weights(spots):
        z = pull[spots]
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) * RATE / (1 + np.sqrt(energy[spots]))

    for _ in range(passes):
        for k in rng.permutation(len(rows)):
            spots = np.append(rows[k], size - 1)
            now = weights(spots)
            slope = _probability(now.sum()) - toxic[k]
            grown = energy[spots] + slope**2
            pull[spots] += slope - (np.sqrt(grown) - np.sqrt(energy[spots])) / RATE * now
            energy[spots] = grown
    return weights(np.arange(size))


def _fit_group(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["id", "toxic"])
    texts = []
    for part in array_slices(pa.array(rows["text"], pa.string())):
        owner, spots = _distinct(*occurrences(part))
        texts += np.split(spots.astype(np.int32), np.searchsorted(owner, np.arange(1, len(part))))
    learned = fit(texts, rows["toxic"].to_numpy(np.float64))
    some = np.flatnonzero(learned)
    return pd.DataFrame({"feature": some, "weight": learned[some]})


@dataclass
class Model:
    """The features whose weights are not zero; the bias has the last place of all."""

    features: np.ndarray
    weights: np.ndarray


def train(
    docs: DataFrame, labels: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text",
    label_column: str = "toxic", learned_texts: int = LEARNED_TEXTS, group_bytes: int = GROUP_BYTES,
) -> Model | None:
    """Learn from ``labels``, which hold 1 for toxic and 0 for other texts by id.

    Only ids for which the condition ``learn`` holds are used, and about
    ``learned_texts`` of them at most. Null ids and labels
    teach nothing; of several labels the largest holds; a null text is an empty
    one. Rows of ``docs`` that share an id are all learned from. Without any labelled
    text there is no model.
    """
    known = materialize(labels.where(F.col(label_column).isNotNull() & learn).groupBy(F.col(id_column).alias("id")).agg(
        F.max(label_column).cast("double").alias("toxic")
    ))
    texts = docs.where(learn).select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    spot = F.pmod(F.xxhash64("id"), F.lit(1 << 30))
    chosen = known.where(spot < int((1 << 30) * min(1.0, learned_texts / max(known.count(), 1))))
    # Two numbers for each of at most about ``learned_texts`` ids.
    rows = texts.join(F.broadcast(chosen), "id")
    total = rows.agg(F.sum(F.octet_length("text") + F.lit(1).cast("long"))).first()[0]
    if not total:
        return None
    groups = -(-total // group_bytes)
    group = F.pmod(F.xxhash64("id", "text"), F.lit(groups))
    fitted = rows.withColumn("group", group).groupBy("group").applyInPandas(_fit_group, "feature long, weight double")
    # No more rows than there are features, whatever the number of texts.
    learned = fitted.groupBy("feature").agg((F.sum("weight") / groups).alias("weight")).orderBy("feature").toPandas()
    discard(known)
    return Model(learned["feature"].to_numpy(np.int64), learned["weight"].to_numpy(np.float64))


def toxicity(text: Column, model: Model | None) -> Column:
    """The probability from 0 to 1 that a text is toxic; an empty or null text has one too, no model gives 0."""
    if model is None:
        return F.lit(0.0)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        table = np.zeros((1 << FEATURE_BITS) + 1)
        table[model.features] = model.weights
        scores = []
        for part in array_slices(texts):
            owner, spots = occurrences(part)
            known = table[spots] != 0
            owner, spots = _distinct(owner[known], spots[known])
            scores.append(_probability(np.bincount(owner, table[spots], minlength=len(part)) + table[-1]))
        return pa.array(np.concatenate(scores) if scores else np.zeros(0))

    return score(text)
