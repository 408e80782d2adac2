"""Logistic regression classifier for document quality, based on language-independent text features."""

import math
import operator
import string
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

from recordnest.llm.words import iter_arrow_values, iter_text_chunks, encode_utf8

# Byte classes whose relative frequencies are used as features.
BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,",
    "!?",
    "#$%&*^~",
    "|<>{}[]\\_=",
    "\n",
)
NUM_FEATURES = len(BYTE_CLASSES) + 6
# Each feature is expanded into a piecewise linear basis with knots at these quantiles.
KNOT_QUANTILES = (0, 0.02, 0.1, 0.3, 0.5, 0.7, 0.9, 0.98, 1)
L2_PENALTY = 0.05

_BYTE_CLASS_MASKS = np.array(
    [[chr(code) in chars for code in range(256)] for chars in BYTE_CLASSES], float
)


def _extract_chunk_features(
    chunk: bytes, compressor: zstandard.ZstdCompressor
) -> np.ndarray:
    words = chunk.split() or [b""]
    lines = chunk.splitlines()
    return np.array(
        [
            *_BYTE_CLASS_MASKS
            @ np.bincount(np.frombuffer(chunk, np.uint8), minlength=256)
            / len(chunk),
            len(chunk) / len(words),
            len(set(words)) / len(words),
            sum(map(operator.eq, words, words[1:])) / len(words),
            len(set(lines)) / len(lines),
            len(compressor.compress(chunk)) / len(chunk),
        ]
    )


def extract_text_features(text: Column | str) -> Column:
    """Extract features from the full text: byte class frequencies, word length, repetition, compression ratio and size.

    Returns null for null or blank text.
    """

    @F.arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=1)

        def compute_feature_vector(value: bytes) -> list[float]:
            totals = sum(
                len(chunk) * _extract_chunk_features(chunk, compressor)
                for chunk in iter_text_chunks(value)
            )
            return [*totals / len(value), math.log(len(value))]

        features = [
            compute_feature_vector(value) if value.strip() else None
            for value in iter_arrow_values(texts)
        ]
        return pa.array(features, pa.list_(pa.float32()))

    return extract_features(encode_utf8(text))


def _to_feature_matrix(features: pa.ListArray) -> np.ndarray:
    return (
        features.fill_null([0.0] * NUM_FEATURES)
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(-1, NUM_FEATURES)
    )


def _piecewise_linear_basis(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Build the design matrix: an intercept column, then each feature scaled and clipped to [0, 1] per knot interval."""
    widths = np.diff(knots, axis=0)
    basis = np.clip(
        (features[:, None, :] - knots[:-1]) / np.where(widths > 0, widths, np.inf), 0, 1
    )
    return np.hstack(
        [np.ones((len(features), 1)), basis.reshape(len(features), widths.size)]
    )


class QualityClassifier(NamedTuple):
    """A fitted quality model. ``base_rate`` is the smoothed fraction of good documents in its training data."""

    corners: np.ndarray
    weights: np.ndarray
    base_rate: float

    @classmethod
    def fit(cls, features: pa.ListArray, is_good: np.ndarray) -> Self:
        """Fit using damped Newton steps with L2 regularization. With no training data, every prediction is even odds."""
        matrix = _to_feature_matrix(features)
        knots = (
            np.quantile(matrix, KNOT_QUANTILES, axis=0)
            if len(matrix)
            else np.zeros((len(KNOT_QUANTILES), NUM_FEATURES))
        )
        design = _piecewise_linear_basis(matrix, knots)

        def loss(weights: np.ndarray) -> float:
            log_odds = design @ weights
            return (
                np.sum(np.logaddexp(0, log_odds) - is_good * log_odds)
                + L2_PENALTY / 2 * weights @ weights
            )

        weights, improvement = np.zeros(design.shape[1]), math.inf
        while improvement > 1e-6:
            probs = (1 + np.tanh(design @ weights / 2)) / 2
            hessian = (design.T * (probs * (1 - probs))) @ design + L2_PENALTY * np.eye(
                len(weights)
            )
            step = np.linalg.solve(
                hessian, design.T @ (is_good - probs) - L2_PENALTY * weights
            )
            while (improvement := loss(weights) - loss(weights + step)) < 0:
                step /= 2
            weights += step
        return cls(knots, weights, (int(is_good.sum()) + 1) / (len(is_good) + 2))

    def log_odds(self, features: Column | str) -> Column:
        """Predict the log odds that a text is good from :func:`extract_text_features` output. Nulls stay null."""

        @F.arrow_udf("double")
        def predict_log_odds(batch: pa.Array) -> pa.Array:
            null_mask = batch.is_null().to_numpy(zero_copy_only=False)
            return pa.array(
                _piecewise_linear_basis(_to_feature_matrix(batch), self.corners)
                @ self.weights,
                mask=null_mask,
            )

        return predict_log_odds(features)
