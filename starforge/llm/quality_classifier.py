"""Score the quality of documents, learning from trusted positives and unlabelled text.

No document is taken as a negative example.  The unlabelled documents are a mixture of good
and bad ones; what they show beyond the good ones' share of them (the class prior, estimated
from both samples) of the trusted positives is the risk on the bad ones.  This estimate of the risk is
kept from falling below zero, where a flexible model would only be learning its examples by
heart (non-negative risk estimation).

The model is a logistic one over measures of a text's form, so it works for any language.
Null and empty texts get the score that such measures of an empty text give.  Repeated
documents get equal scores.  Without any trusted positive every score is 0.5.
No documents give no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.text_arrays import Texts, byte_class
from starforge.llm.text_columns import add_text_columns
from starforge.llm.text_measures import DIGITS, SHOUTS, STOPS, UPPER, Measures
from starforge.session import read_input

#: At most so many trusted positives, and as many unlabelled documents, are used for fitting.
SAMPLE_DOCUMENTS = 10_000
FEATURES = ("length", "symbols", "capitals", "repeated", "exclamations", "digits", "bars", "stops", "word_length", "repeated_lines")
BAR = byte_class("|", False)


def text_features(texts: Texts) -> np.ndarray:
    """One row per text, one column per name in FEATURES."""
    m = Measures(texts)
    words, chars = np.maximum(m.n_words, 1), np.maximum(m.word_chars, 1)
    return np.column_stack([
        np.log1p(m.n_words), np.minimum(m.n_symbols / words, 1), m.count(UPPER) / chars,
        m.n_repeat_words / words * np.minimum(m.n_words / 50, 1), np.minimum(m.count(SHOUTS) / words, 1), m.count(DIGITS) / chars,
        np.minimum(m.count(BAR) / words, 1), np.minimum(m.count(STOPS) / words, 1), np.minimum(m.word_chars / words, 20),
        m.n_dup_lines / np.maximum(m.n_lines, 1)])


@dataclass(frozen=True)
class QualityModel:
    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        margin = np.column_stack([(features - self.center) / self.scale, np.ones(len(features))]) @ self.weights
        return 1 / (1 + np.exp(-np.clip(margin, -40, 40)))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.05,
                            decay: float = 1e-4) -> QualityModel:
    """Minimise the non-negative risk by gradient steps with adaptive sizes.

    While the estimated risk on the bad documents is below zero, steps go up that estimate.
    """
    center, scale = unlabelled.mean(0), unlabelled.std(0) + 1e-6
    p, u = (np.column_stack([(x - center) / scale, np.ones(len(x))]) for x in (positive, unlabelled))
    w, mean, square = np.zeros(p.shape[1]), 0.0, 0.0
    for step in range(1, steps + 1):
        at_p, at_u = np.clip(p @ w, -40, 40), np.clip(u @ w, -40, 40)
        good_p, good_u = 1 / (1 + np.exp(-at_p)), 1 / (1 + np.exp(-at_u))
        bad_risk = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        bad_slope = good_u @ u / len(u) - prior * (good_p @ p) / len(p)
        good_slope = prior * ((good_p - 1) @ p) / len(p)
        slope = (good_slope + bad_slope if bad_risk >= 0 else -bad_slope) + decay * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        w = w - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(center, scale, w)


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among the unlabelled, from these two samples alone.

    Above any score, the unlabelled hold at least that share of what the positives hold.  The
    bound is closest where hardly any bad text scores as high, so the score is chosen at which
    it is lowest with room for chance.  One half of the rows teaches the scores, the other is counted.
    """
    if min(len(positive), len(unlabelled)) < 2:
        return 0.5
    model = fit_positive_unlabelled(positive[::2], unlabelled[::2], 0.5)
    good, mixed = (np.sort(model.scores(rows[1::2])) for rows in (positive, unlabelled))
    above_good = 1 - np.arange(len(good)) / len(good)
    above_mixed = 1 - np.searchsorted(mixed, good) / len(mixed)
    chance = sum(np.sqrt(np.log(40) / (2 * len(x))) for x in (good, mixed))
    best = np.argmin((above_mixed + chance) / above_good)
    return float(above_mixed[best] / above_good[best])


def held_out(doc_id: str = "doc_id") -> Column:
    """One of three parts of the documents by id, never used for learning; null ids are not in it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def fit_quality_model(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> QualityModel | None:
    """Fit on bounded samples outside the held-out part; documents labelled both ways are not trusted."""
    trusted = labels.where(~held_out()).groupBy("doc_id").agg(F.min("quality").alias("quality")).where("doc_id is not null and quality is not null")
    def some(ids: DataFrame, role: str) -> DataFrame:
        return ids.select("doc_id", F.xxhash64("doc_id", F.lit(role)).alias("turn")).orderBy("turn", "doc_id").limit(sample).select("doc_id", F.lit(role).alias("role"))
    chosen = some(trusted.where("quality = 1"), "positive").unionByName(some(documents.where(~held_out()).select("doc_id").where("doc_id is not null"), "unlabelled"))
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = add_text_columns(texts, ", ".join(f"{f} double" for f in FEATURES), lambda t: list(text_features(t).T)).select("role", *FEATURES).toPandas()
    rows = rows.sort_values(list(FEATURES))  # so that the sums below do not depend on which task answers first
    parts = {role: part[list(FEATURES)].to_numpy(float) for role, part in rows.groupby("role")}
    if "positive" not in parts or "unlabelled" not in parts:
        return None
    prior = estimate_prior(parts["positive"], parts["unlabelled"])
    return fit_positive_unlabelled(parts["positive"], parts["unlabelled"], min(max(prior, 0.01), 0.99))


def score_documents(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """Add quality_score, from 0 to 1."""
    return add_text_columns(documents, "quality_score double",
                            lambda t: [model.scores(text_features(t)) if model else np.full(len(t), 0.5)])


def run_quality_scores(spark, sf_dir: str) -> DataFrame:
    """A quality score for every document, and whether its label could have been learnt from."""
    documents = read_input(spark, sf_dir, "documents").select("doc_id", "text")
    scored = score_documents(documents, fit_quality_model(documents, read_input(spark, sf_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))
