"""A lightweight text classifier that predicts domain probabilities for each document."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from candlelake.llm.frames import (
    sample_labelled_documents,
    apply_text_udf,
    to_lists,
    to_matrix,
)

_FEATURE_BITS = 9
# Hashed trigram buckets, plus the text length and a bias term.
_NUM_FEATURES = (1 << _FEATURE_BITS) + 2
# Knuth's multiplicative hash constant for 32-bit integers.
_HASH_MULTIPLIER = np.uint32(2654435761)

_FIT_STEPS, _PENALTY = 400, 1e-5


def text_features(texts: pa.Array) -> np.ndarray:
    """Featurize texts as square roots of hashed byte trigram frequencies, log length and a bias."""
    features = np.ones((len(texts), _NUM_FEATURES), np.float32)
    for row, text in zip(features, texts.cast(pa.large_binary()).to_pylist()):
        trigrams = np.ndarray(len(text), "<u4", text + b"   ", strides=(1,)) & 0xFFFFFF
        buckets = trigrams * _HASH_MULTIPLIER >> 32 - _FEATURE_BITS
        row[:-2] = np.sqrt(
            np.bincount(buckets, minlength=_NUM_FEATURES - 2) / max(len(text), 1)
        )
        row[-2] = np.log1p(len(text)) / 10
    return features


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial logistic regression with one column of ``weights`` per domain."""

    domains: tuple[str, ...]
    weights: np.ndarray

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return one row of probabilities per text, in the order of ``domains``."""
        return _softmax(np.einsum("tf,fd->td", text_features(texts), self.weights))


def _fit_weights(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit weights by Nesterov accelerated gradient descent, centring features to converge faster."""
    means = np.append(features[:, :-1].mean(axis=0), np.float32(0))
    centred = features - means
    # The loss curvature is at most half the features' mean squared norm, which is 1 for the bias.
    step_size = np.full(
        (_NUM_FEATURES, 1), 2 / ((centred[:, :-1] ** 2).sum(axis=1).mean() + 1e-3)
    )
    step_size[-1] = 2
    weights = lookahead = np.zeros((_NUM_FEATURES, targets.shape[1]))
    for step in range(_FIT_STEPS):
        errors = _softmax(centred @ lookahead.astype(np.float32)) - targets
        updated = lookahead - step_size * (
            centred.T @ errors / len(targets) + _PENALTY * lookahead
        )
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    weights[-1] -= means @ weights
    return weights


def fit_domain_classifier(
    documents: DataFrame, labels: DataFrame, max_examples: int = 6000, seed: int = 0
) -> DomainClassifier:
    """Train a classifier to predict the ``domain`` in ``labels`` from document text alone.

    At most ``max_examples`` labelled documents are used; their features are collected and fitted on
    the driver. Null labels are ignored. With no labelled documents, the only domain is ``unknown``.
    """
    labels = labels.select("doc_id", col("domain").cast("string").alias("label"))
    features = apply_text_udf(
        lambda texts: to_lists(text_features(texts)), "array<float>"
    )
    sample = sample_labelled_documents(documents, labels, max_examples, seed)
    examples = sample.select("doc_id", "label", features.alias("features")).toArrow()
    if not len(examples):
        return DomainClassifier(("unknown",), np.zeros((_NUM_FEATURES, 1)))
    examples = examples.sort_by("doc_id")
    domains, label_idx = np.unique(examples["label"].to_numpy(), return_inverse=True)
    one_hot = np.eye(len(domains), dtype=np.float32)[label_idx]
    weights = _fit_weights(to_matrix(examples["features"]), one_hot)
    return DomainClassifier(tuple(domains), weights)
