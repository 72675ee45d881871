"""Shared training utilities: bounded sampling, in-memory logistic regression and classifier output columns."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.llm.frames import sanitize_text


def hash_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Return the ``size`` rows with the smallest hashes of the unique ``key``, or all rows if there are fewer.

    A plain top-k would send ``size`` rows from every partition to one task. Prefiltering on the hash leaves about
    twice the sample size in total, with enough margin that the probability of too few rows is below 10**-20.
    """
    key_hash = F.xxhash64(key)
    fraction = (2 * size + 100) / max(df.count(), 1)
    candidates = (
        df.where(key_hash < int(fraction * 2**64) - 2**63) if fraction < 1 else df
    )
    return candidates.orderBy(key_hash, key).limit(size)


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label: str, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for a deterministic sample of at most ``max_examples`` documents.

    Documents with a null id, no label of 0 or 1, or conflicting labels are excluded. Rows that share an id are
    deduplicated by taking the maximum text.
    """
    label_value = F.col(label).cast("int")
    labels_by_doc = labels.where(
        F.col("doc_id").isNotNull() & label_value.isin(0, 1)
    ).groupBy("doc_id")
    consistent_labels = labels_by_doc.agg(
        F.min(label_value).alias("label"), F.max(label_value).alias("highest")
    ).where("label = highest")
    sampled_labels = hash_sample(consistent_labels, "doc_id", max_examples)
    texts = documents.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, stiffness: float
) -> np.ndarray:
    """Fit logistic regression with L2 regularization towards ``prior``. Return the prior if there are no examples."""

    def loss(weights: np.ndarray) -> float:
        margins = (features @ weights) * (1 - 2 * labels)
        return (
            np.logaddexp(0, margins).sum()
            + stiffness / 2 * np.square(weights - prior).sum()
        )

    weights = prior.astype(float)
    for _ in range(100):
        probabilities = sigmoid(features @ weights)
        gradient = features.T @ (probabilities - labels) + stiffness * (weights - prior)
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + stiffness * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def with_prediction(documents: DataFrame, score: Column) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 if the score is at least 0.5 and 0 otherwise."""
    return documents.withColumn("score", score).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
