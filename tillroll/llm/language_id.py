"""Language identification by Bayesian fusion of evidence.

The posterior of a language is the product of what the text says (counts of
character triples, learned from texts of known language), of what the markup
declares, and of a prior for the address. The prior is what the other pages of the
host say, smoothed towards those of the registered domain, these towards those of
the address suffix, and these towards the language that the suffix names or the
whole crawl. A page never counts among the others of its address. All tables come from grouped
aggregation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import mix, text_slices
from tillroll.session import materialize

FEATURE_BITS = 14
# Text evidence counts as this many independent letters at most; overlapping triples are not independent.
MOST_LETTERS = 200.0
# What a page declares, and the language that a suffix is spelled like, are right about this often.
DECLARED_TRUST = 0.9
SUFFIX_TRUST = 0.6
SMOOTHING = 5.0
# What is never closed lasts to the end, so that no part of a page is searched twice.
_TAGS = re.compile(r"<(script|style)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[^<>]*>?|&#?\w{1,32};", re.S | re.I)


def _features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed letter triples of all texts, and the text of each."""
    joined = [np.frombuffer(f"  {(t or '').lower()} ".encode("utf-32-le", "replace"), np.uint32) for t in texts]
    sizes = np.array([len(j) for j in joined])
    codes = np.concatenate(joined).astype(np.uint64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    known = (codes >= 97) & (codes <= 122) | (codes >= 192)
    codes = np.where(known, codes, np.uint64(32))
    state = mix(mix(mix(np.full(len(codes) - 2, 3, np.uint64), codes[:-2]), codes[1:-1]), codes[2:])
    keep = (owner[2:] == owner[:-2]) & known[1:-1]
    return (state[keep] >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), owner[2:][keep]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        languages = batch.column("lang").dictionary_encode()
        names, which = languages.dictionary.to_pylist(), languages.indices.to_numpy(zero_copy_only=False)
        features, owner = _features(batch.column("text").to_pylist())
        counts = np.bincount(which[owner] * (1 << FEATURE_BITS) + features, minlength=len(names) << FEATURE_BITS)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([names[k] for k in some >> FEATURE_BITS], pa.string()), pa.array(some & ((1 << FEATURE_BITS) - 1)), pa.array(counts[some].astype(np.int64))],
            names=["lang", "feature", "n"],
        )


def text_model(texts: DataFrame) -> pd.DataFrame:
    """Log likelihoods, one row per language and one column per feature, from rows of (lang, text)."""
    known = texts.where("lang is not null and text is not null").select("lang", "text")
    counts = known.mapInArrow(_count, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()
    table = counts.pivot(index="lang", columns="feature", values="n").reindex(columns=range(1 << FEATURE_BITS)).fillna(0.0).sort_index() + 0.5
    return np.log(table.div(table.sum(axis=1), axis=0))


def _likelihoods(model: pd.DataFrame):
    table = model.to_numpy()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = [_TAGS.sub(" ", t or "") if m else t for t, m in zip(batch.column("text").to_pylist(), batch.column("markup").to_pylist())]
            features, owner = _features(texts)
            sums = np.stack([np.bincount(owner, row[features], minlength=len(texts)) for row in table], axis=1)
            letters = np.maximum(np.bincount(owner, minlength=len(texts)), 1)[:, None]
            scaled = sums / letters * np.minimum(letters, MOST_LETTERS)
            offsets = np.arange(0, scaled.size + 1, len(table), dtype=np.int32)
            kept = [n for n in batch.schema.names if n not in ("text", "markup")]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(n) for n in kept], pa.ListArray.from_arrays(offsets, pa.array(scaled.ravel()))], names=[*kept, "text_log"]
            )

    return read


def page_evidence(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """What a web page says about its language: id, text, markup, declared, suffix, host, domain."""
    host = F.lower(F.regexp_extract(F.col(url_column), r"^[a-zA-Z]+://(?:[^/@]*@)?([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract(F.col(html_column), r"(?i)<html[^<>]*\blang\s*=\s*[\"']?([a-z]{2,3})", 1))
    # Below a country, short names such as "co" or "ac" are open to everyone, so that the domain has a part more.
    shared = host.rlike(r"\.[a-z]{2,3}\.[a-z]{2}$")
    return pages.select(
        F.col(id_column).cast("long").alias("id"), F.col(html_column).alias("text"), F.lit(True).alias("markup"),
        F.nullif(declared, F.lit("")).alias("declared"), F.nullif(F.substring_index(host, ".", -1), F.lit("")).alias("suffix"),
        F.nullif(host, F.lit("")).alias("host"),
        F.nullif(F.when(shared, F.substring_index(host, ".", -3)).otherwise(F.substring_index(host, ".", -2)), F.lit("")).alias("domain"),
    )


def identify(evidence: DataFrame, model: pd.DataFrame) -> DataFrame:
    """Columns id, language and probability for every row of evidence.

    Missing evidence says nothing: a null or empty text, a missing declaration, a
    suffix that is no language's, a row without a host. Ties go to the language
    that is first by name. Repeated rows get equal answers. A model without languages
    names none.
    """
    languages = model.index.tolist()
    if not languages:
        return evidence.select("id", F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"))
    schema = "id long, declared string, suffix string, host string, domain string, text_log array<double>"
    rows = materialize(evidence.select("id", "declared", "suffix", "host", "domain", "text", "markup").mapInArrow(_likelihoods(model), schema))

    def trust(column: str, right: float, unknown: list[float]) -> Column:
        wrong = (1 - right) / max(len(languages) - 1, 1)
        named = F.array(*[F.when(F.col(column) == name, right).otherwise(wrong) for name in languages])
        return F.when(F.col(column).isin(languages), named).otherwise(F.array(*[F.lit(x) for x in unknown]))

    declared = trust("declared", DECLARED_TRUST, [1.0] * len(languages))
    logs = rows.withColumn("own", F.zip_with("text_log", declared, lambda t, d: t + F.log(d)))
    normal = lambda a: F.transform(a, lambda x: F.exp(x - F.array_max(a)))
    total = lambda a: F.aggregate(a, F.lit(0.0), lambda s, x: s + x)
    soft = logs.withColumn("raw", normal(F.col("own"))).withColumn("soft", F.transform("raw", lambda x: x / total(F.col("raw"))))
    counts = lambda column: F.array(*[F.sum(F.col(column)[k]) for k in range(len(languages))])
    hosts = materialize(soft.where("host is not null").groupBy("suffix", "domain", "host").agg(counts("soft").alias("in_host")))
    everything = hosts.agg(counts("in_host")).first()[0]
    seen = sum(x or 0.0 for x in everything) + 1.0
    overall = [((x or 0.0) + 1.0 / len(languages)) / seen for x in everything]
    domains = hosts.groupBy("domain").agg(counts("in_host").alias("in_domain"))
    suffixes = hosts.groupBy("suffix").agg(counts("in_host").alias("in_suffix"))
    places = hosts.join(domains, "domain").join(suffixes, "suffix").select("host", "in_host", "in_domain", "in_suffix")
    fused = soft.join(places, "host", "left").withColumn("prior", trust("suffix", SUFFIX_TRUST, overall))
    for level in ("in_suffix", "in_domain", "in_host"):
        others = F.zip_with(level, "soft", lambda n, mine: F.greatest(n - mine, F.lit(0.0)))
        fused = fused.withColumn("others", others).withColumn("n", total(F.col("others")))
        smoothed = F.zip_with("others", "prior", lambda n, above: (n + SMOOTHING * above) / (F.col("n") + SMOOTHING))
        fused = fused.withColumn("prior", F.coalesce(smoothed, "prior"))
    fused = fused.withColumn("all", F.zip_with("own", "prior", lambda a, p: a + F.log(p)))
    weights = fused.withColumn("raw", normal(F.col("all")))
    best = F.array_position("raw", F.array_max("raw")).cast("int")
    return weights.select(
        "id", F.get(F.array(*[F.lit(x) for x in languages]), best - 1).alias("language"),
        (F.array_max("raw") / total(F.col("raw"))).alias("probability"),
    )
