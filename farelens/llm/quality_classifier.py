"""A quality classifier on document statistics: regularised quadratic discriminant analysis.

Each class is a normal distribution over transformed statistics of a text. Class covariances are
shrunk towards the pooled one and towards a sphere, which keeps them invertible for small samples
and constant statistics. A score is the difference of the two log densities, through the logistic
function; the Cholesky factors are computed once and travel with the model.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PER_CLASS = 5000  # labelled documents of each class that a model is fitted to, at most
POOLED_SHARE = 0.02
SPHERE_SHARE = 0.002
PSEUDO_WORDS = 50


def _bytes_in(characters: str) -> np.ndarray:
    mask = np.zeros(256)
    mask[list(characters.encode())] = 1
    return mask


# Kinds of bytes that are counted: capitals, digits, line ends, marks of prose, other marks.
BYTE_KINDS = np.stack([
    _bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _bytes_in("0123456789"), _bytes_in("\n"),
    _bytes_in(".,;:'\"()-?"), _bytes_in("!#$%&*+/<=>@[\\]^_`{|}~")], axis=1)


def text_features(texts: pd.Series) -> np.ndarray:
    """One row of transformed statistics for every text; null counts as empty.

    Numbers of words and of distinct words, characters a word, and the rate of each kind of byte,
    as logarithms. Rates are smoothed by 50 words, so short texts stay near the middle.
    """
    words, distinct, size = (np.zeros(len(texts)) for _ in range(3))
    kinds = np.zeros((len(texts), BYTE_KINDS.shape[1]))
    for i, text in enumerate(texts):
        if text:
            data = text.encode("utf-8", "replace")
            split = text.split()
            words[i], distinct[i] = len(split), len(set(split))
            histogram = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
            kinds[i] = histogram @ BYTE_KINDS
            size[i] = len(data) - histogram[32]
    smooth = (words + PSEUDO_WORDS)[:, None]
    return np.hstack([
        np.log(words + 10)[:, None], np.log(distinct + 10)[:, None],
        np.log((size[:, None] + 5 * PSEUDO_WORDS) / smooth), np.log((kinds + 2) / smooth)])


@dataclass(frozen=True)
class QualityModel:
    """Means, inverse Cholesky factors and log determinants of the classes 0 and 1."""

    means: np.ndarray
    whiteners: np.ndarray
    offsets: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1 for every row of features."""
        log_density = [offset - 0.5 * (((features - mean) @ whitener.T) ** 2).sum(axis=1)
                       for mean, whitener, offset in zip(self.means, self.whiteners, self.offsets)]
        return 1 / (1 + np.exp(np.clip(log_density[0] - log_density[1], -500, 500)))


def fit(features: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Fit both classes with equal prior weight.

    A class without rows gets the mean and covariance of all rows.
    """
    size = features.shape[1]
    groups = [features[labels == label] if (labels == label).any() else features
              for label in (0, 1)]
    if not len(features):
        groups = [np.zeros((1, size))] * 2
    covariances = [np.cov(g.T, bias=True) for g in groups]
    pooled = sum(len(g) * c for g, c in zip(groups, covariances)) / sum(map(len, groups))
    whiteners, offsets = [], []
    for covariance in covariances:
        shrunk = (1 - POOLED_SHARE) * covariance + POOLED_SHARE * pooled
        sphere = max(np.trace(pooled) / size, 1e-3) * np.eye(size)
        factor = np.linalg.cholesky((1 - SPHERE_SHARE) * shrunk + SPHERE_SHARE * sphere)
        whiteners.append(np.linalg.inv(factor))
        offsets.append(-np.log(np.diag(factor)).sum())
    return QualityModel(np.stack([g.mean(axis=0) for g in groups]), np.stack(whiteners),
                        np.array(offsets))


def train(sample: DataFrame) -> QualityModel:
    """Fit a model to ``text, label`` rows; the sample's statistics come to the driver, not texts."""
    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series(list(text_features(texts)))

    rows = sample.select(features("text").alias("features"), "label").toPandas()
    size = text_features(pd.Series([""])).shape[1]
    return fit(np.array(rows["features"].tolist()).reshape(-1, size), rows["label"].to_numpy())


def quality_score(model: QualityModel, text: Column) -> Column:
    """The score of a text, 0 to 1; higher means that label 1 is likelier."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(text_features(texts)))

    return score(text)
