"""Toxicity classification based on compression distance.

Each window of a text is compressed with two zstandard dictionaries, one trained on toxic documents and one on
non-toxic documents. Its *gain* is the number of bytes saved by the toxic dictionary. There are two window scales, each
with its own pair of dictionaries. Word windows detect individual slurs, including stems and variants. Overlapping
byte windows detect toxic phrases made of harmless words, and abuse in scripts without spaces. The weight of each gain
threshold is calibrated on labelled documents held out from dictionary training.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgram.execution import Batches, arrow_function, map_batches
from callgram.functions.draws import SEED
from callgram.llm import buffers
from callgram.llm.columns import text_or_empty
from callgram.llm.dictionaries import (
    Dictionaries,
    DictionaryLimits,
    train_phrase_dictionaries,
    train_word_dictionaries,
)
from callgram.llm.joins import sample_training_documents
from callgram.llm.tables import stored
from callgram.llm.text_windows import (
    BATCH_BYTES,
    Windows,
    byte_windows,
    normalize_texts,
    word_windows,
)
from callgram.models.counts import from_lists, to_lists

MAX_LABELLED = 20_000

# Compression gain thresholds, in bytes. A window counts towards every threshold it meets.
WORD_THRESHOLDS = (1, 2, 3, 4, 5, 6, 7, 8)
PHRASE_THRESHOLDS = (6, 9, 13, 18, 24)

_CALIBRATE_EVERY = 4


@dataclass(frozen=True)
class WindowScale:
    """A windowing function (``cut``) with its compression dictionaries and gain thresholds.

    Rates are smoothed by adding ``prior_windows`` non-toxic windows, so a single window cannot flag a short text.
    """

    cut: Callable[[pa.Array], Windows]
    dictionaries: Dictionaries
    thresholds: tuple[int, ...]
    prior_windows: int

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return features per normalised text: sqrt(percentage) and log1p(count) of windows meeting each threshold."""
        windows = self.cut(texts)
        gains = self.dictionaries.gains(windows.contents)[windows.codes]
        hits_by_threshold = (
            np.flatnonzero(gains >= threshold) for threshold in self.thresholds
        )
        counts = np.stack(
            [
                np.diff(np.searchsorted(hits, windows.offsets))
                for hits in hits_by_threshold
            ],
            axis=1,
        )
        percentages = (
            100 * counts / (np.diff(windows.offsets)[:, None] + self.prior_windows)
        )
        return np.hstack([np.sqrt(percentages), np.log1p(counts)])


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model (``weights`` and ``bias``) over the features extracted by ``scales``."""

    scales: tuple[WindowScale, ...]
    weights: np.ndarray
    bias: float

    def score(self, text_col: str = "text") -> Column:
        """Return the probability that the full text in ``text_col`` is toxic. Nulls and texts without words score 0."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            logits = _extract_features(self.scales, texts) @ self.weights + self.bias
            return pc.if_else(
                pc.match_substring_regex(texts, r"[\pL\pN]"), _sigmoid(logits), 0.0
            )

        return arrow_function(predict_proba, "double")(
            F.make_valid_utf8(text_or_empty(text_col))
        )

    def classify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``predicted`` (1 if the score is at least 0.5) for each input row.

        Null ids and duplicate rows are preserved, and texts are never truncated. Extra columns are ignored, and empty
        input produces an empty result.
        """
        return docs.select("doc_id", self.score().alias("score")).selectExpr(
            "*", "int(score >= 0.5) AS predicted"
        )

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows that score below 0.5, keeping all columns."""
        return docs.filter(self.score() < 0.5)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    limits: DictionaryLimits = DictionaryLimits(),
    seed: int = SEED,
) -> ToxicityModel:
    """Train on a seeded sample of at most ``max_labelled`` documents labelled 0 or 1 in ``labels.toxic``.

    Labels with a null id, a null value or no matching document are ignored; conflicting labels resolve to toxic.
    Only the text is used, without truncation. If either class is missing, every text scores roughly the fraction of
    toxic examples. With no examples at all, nothing is predicted toxic.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.expr("bool_or(boolean(toxic)) AS toxic")
    )
    sample = sample_training_documents(
        docs, valid_labels, max_labelled, seed
    ).withColumn("text", F.make_valid_utf8(text_or_empty()))
    sample = stored(sample, "toxicity-examples")
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATE_EVERY)) == 0
    scales = (
        WindowScale(
            word_windows,
            train_word_dictionaries(sample.filter(~is_holdout), limits),
            WORD_THRESHOLDS,
            prior_windows=50,
        ),
        WindowScale(
            byte_windows,
            train_phrase_dictionaries(sample.filter(~is_holdout), limits),
            PHRASE_THRESHOLDS,
            prior_windows=10,
        ),
    )

    def featurize_batches(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            yield {
                "toxic": batch["toxic"],
                "evidence": to_lists(_extract_features(scales, batch["text"])),
            }

    holdout = map_batches(
        sample.filter(is_holdout),
        featurize_batches,
        "toxic BOOLEAN, evidence ARRAY<DOUBLE>",
    ).toArrow()
    features = from_lists(holdout["evidence"], _count_features(scales))
    return ToxicityModel(scales, *_calibrate(features, holdout["toxic"].to_numpy()))


def _count_features(scales: Sequence[WindowScale]) -> int:
    return sum(2 * len(scale.thresholds) for scale in scales)


def _extract_features(scales: Sequence[WindowScale], texts: pa.Array) -> np.ndarray:
    chunks = (
        normalize_texts(texts[row_slice])
        for row_slice in buffers.iter_chunk_slices(texts, BATCH_BYTES)
    )
    chunk_features = (
        np.hstack([scale.evidence(chunk) for scale in scales]) for chunk in chunks
    )
    return np.vstack([np.zeros((0, _count_features(scales))), *chunk_features])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _calibrate(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.02
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with Newton's method, dropping features with negative weights one at a time.

    A synthetic non-toxic example with all-zero features keeps the bias negative when there is no training data.
    """
    design_matrix = np.hstack(
        [np.pad(features, ((0, 1), (0, 0))), np.ones((len(features) + 1, 1))]
    )
    targets = np.append(labels, False).astype(float)
    while True:
        weights = np.zeros(design_matrix.shape[1])
        for _ in range(30):
            probs = _sigmoid(design_matrix @ weights)
            hessian = (
                design_matrix.T * probs * (1 - probs)
            ) @ design_matrix + l2_penalty * np.eye(len(weights))
            weights -= np.linalg.solve(
                hessian, design_matrix.T @ (probs - targets) + l2_penalty * weights
            )
        if weights[:-1].min() >= 0:
            return weights[:-1], float(weights[-1])
        design_matrix[:, weights[:-1].argmin()] = 0
