"""Toxicity scores from a counterfactually regularised classifier.

A logistic model over words and word beginnings learns from labelled documents.
Groups that are often insulted would by themselves make a neutral mention look
toxic.  So every labelled text that names a group is compared with its
counterfactual, the same text with the identity term swapped for another one,
and the fit pays for each change that the swap makes to the score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexfleet.llm.rows import add_from_text, bounded_sample

#: Terms that can take each other's place in a sentence.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("disabled", "blind", "deaf"),
)
TRAINING_ROWS = 10_000
FEATURES = 1_000
PREFIXES = (4, 5, 6)
THRESHOLD = 0.7
LETTERS = re.compile(r"[^\W\d_]+")
KEPT_RUNS = 500_000


def word_features(run: str, identity: frozenset[str]) -> list[str]:
    """Features of the words in a lower-cased run without white space: each word, and
    its beginnings marked by a dash.  An identity term is only ever itself."""
    found = []
    for word in LETTERS.findall(run):
        found.append(word)
        if word not in identity:
            found.extend(word[:n] + "-" for n in PREFIXES if len(word) >= n)
    return found


@dataclass
class ToxicityModel:
    """Weights of the features that a text holds at least once."""

    vocabulary: dict[str, int]
    weights: np.ndarray
    bias: float
    identity: frozenset[str]
    known: dict[str, tuple[int, ...]] = field(default_factory=dict)

    def features(self, text: str | None) -> list[int]:
        """Numbers of the known features in the whole text."""
        if len(self.known) > KEPT_RUNS:
            self.known.clear()
        runs = set((text or "").lower().split())
        for run in runs.difference(self.known):
            numbers = (self.vocabulary.get(f) for f in word_features(run, self.identity))
            self.known[run] = tuple(n for n in numbers if n is not None)
        return sorted({n for run in runs for n in self.known[run]})

    def score(self, text: str | None) -> tuple[float, int]:
        """Probability of label 1, and whether it reaches ``THRESHOLD``."""
        logit = self.bias + float(self.weights[self.features(text)].sum())
        score = float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))
        return score, int(score >= THRESHOLD)


def fit(rows: np.ndarray, labels: np.ndarray, swaps: np.ndarray, ridge: float = 1e-4, fairness: float = 1.0, steps: int = 400):
    """Weights and bias of the regularised logistic fit.

    ``rows`` holds a 1 for each feature of each text.  ``swaps[i, j]`` is the share
    of texts in which identity feature i stands and j doesn't: putting j in its
    place moves the score by ``w[j] - w[i]``, whose square is the penalty.
    """
    n, width = rows.shape
    weights, bias = np.zeros(width, dtype=np.float32), float(np.log((labels.sum() + 0.5) / (n - labels.sum() + 0.5)))
    swaps = swaps + swaps.T
    step = 1.0 / (0.25 * max(1.0, float(rows.sum(axis=1).mean())) + ridge + 2 * fairness * float(swaps.sum(axis=1).max(initial=0)))
    ahead, ahead_bias = weights, bias
    for k in range(steps):
        error = 1 / (1 + np.exp(-np.clip(rows @ ahead + ahead_bias, -30, 30))) - labels
        slope = rows.T @ error / n + ridge * ahead + fairness * (swaps.sum(axis=1) * ahead - swaps @ ahead)
        new, new_bias = ahead - step * slope, ahead_bias - step * float(error.mean())
        pace = k / (k + 3)
        ahead, ahead_bias = new + pace * (new - weights), new_bias + pace * (new_bias - bias)
        weights, bias = new.astype(np.float32), new_bias
    return weights, bias


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    text: str = "text",
    label: str = "toxic",
    key: str = "doc_id",
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Learn from the documents that have a label in ``labels``, joined by ``key``.

    Of more than ``TRAINING_ROWS`` labelled documents about so many are taken, by a
    hash of the key, and the ``FEATURES`` strongest features are kept, so what
    comes to the driver is bounded.  Labels other than 0 and 1 are left out and null
    texts count as empty.  Without any labelled row every score is 0.5.
    """
    identity = frozenset(term for group in identity_terms for term in group)
    known = labels.filter(F.col(label).cast("int").isin(0, 1)).select(key, F.col(label).cast("int").alias("label"))
    labelled = bounded_sample(known, key, TRAINING_ROWS).join(docs.select(key, F.col(text).alias("text")), key)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, list[int]] = {}
            for y, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                runs = set((value.as_py() or "").lower().split())
                for feature in {f for run in runs for f in word_features(run, identity)}:
                    counts.setdefault(feature, [0, 0])[y] += 1
            clean, toxic = zip(*counts.values()) if counts else ((), ())
            columns = [pa.array(list(counts), pa.string()), pa.array(clean, pa.int64()), pa.array(toxic, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["feature", "clean", "toxic"])

    sizes = dict(labelled.groupBy("label").count().collect())
    n_clean, n_toxic = sizes.get(0, 0), sizes.get(1, 0)
    in_toxic, in_clean = (F.col("toxic") + 0.5) / (n_toxic + 1), (F.col("clean") + 0.5) / (n_clean + 1)
    strongest = (
        labelled.select("label", "text")
        .mapInArrow(count, "feature STRING, clean BIGINT, toxic BIGINT")
        .groupBy("feature")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .orderBy((in_toxic * F.log(in_toxic / in_clean)).desc(), "feature")
        .limit(FEATURES)
    )
    features = sorted({row.feature for row in strongest.select("feature").collect()} | identity)
    model = ToxicityModel({f: i for i, f in enumerate(features)}, np.zeros(len(features), np.float32), 0.0, identity)
    if not n_clean + n_toxic:
        return model
    sample = labelled.select("label", "text").mapInPandas(
        lambda frames: (pd.DataFrame({"label": f["label"], "features": f["text"].map(model.features)}) for f in frames),
        "label INT, features ARRAY<INT>",
    )
    found = sample.toPandas()
    rows = np.zeros((len(found), len(features)), dtype=np.float32)
    for i, numbers in enumerate(found["features"]):
        rows[i, numbers] = 1
    swaps = np.zeros((len(features), len(features)), dtype=np.float32)
    for group in identity_terms:
        numbers = [model.vocabulary[term] for term in group]
        named = rows[:, numbers]
        swaps[np.ix_(numbers, numbers)] = named.T @ (1 - named) / len(rows)
    model.weights, model.bias = fit(rows, found["label"].to_numpy(np.float32), swaps)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add score (0 to 1, higher: likelier toxic) and predicted (1 from ``THRESHOLD`` on)
    to every row of ``docs``, from its whole text; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_from_text(docs, text, "score DOUBLE, predicted INT", lambda: shared.value.score)
