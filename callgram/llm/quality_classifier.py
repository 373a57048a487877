"""A weakly supervised quality classifier that needs no human labels.

Overlapping labelling functions (LFs) vote on every document. Expectation-maximisation (Dawid and Skene, 1979)
estimates their accuracies from their agreement alone and assigns a posterior label to each vote pattern. Those
soft labels train a linear model over hashed tokens, which can also score texts on which every LF abstains.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgram.functions.draws import SEED
from callgram.functions.expressions import typed_literal, expand_struct_once, let
from callgram.llm.columns import text_or_empty, extract_words
from callgram.llm.joins import sample_training_documents
from callgram.llm.tables import stored

BAD, ABSTAIN, GOOD = 0, 1, 2

MAX_TRAINING_DOCS = 20_000
N_FEATURES = 1 << 16

# Twelve LFs give about half a million possible vote patterns, which bounds the size of the EM input.
MAX_LABELLING_FUNCTIONS = 12

_TOKEN_PATTERN = r"\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+"

# Synthetic feature for a token equal to the previous one. The space keeps it distinct from any real token.
_REPEATED_TOKEN_MARKER = "same again"


class LabellingFunction(NamedTuple):
    """SQL conditions on the quality signals for voting bad or good. Checks ``bad`` first and abstains if neither holds."""

    name: str
    bad: str
    good: str = "false"


LABELLING_FUNCTIONS = (
    LabellingFunction(
        "plain",
        bad="n_plain < 0.7 * n_words",
        good="n_plain > 0.9 * n_words AND n_distinct > 0.2 * n_words",
    ),
    LabellingFunction(
        "variety", bad="n_distinct < 0.2 * n_words", good="n_distinct > 0.55 * n_words"
    ),
    LabellingFunction(
        "fresh_words",
        bad="n_plain - n_stutters < 0.6 * n_words",
        good="n_plain - n_stutters > 0.85 * n_words",
    ),
    LabellingFunction(
        "noise", bad="n_symbols + n_exclamations + n_stutters > 0.3 * n_words"
    ),
    LabellingFunction("symbols", bad="n_symbols > 0.25 * n_words"),
    LabellingFunction("shouting", bad="n_capitals > 2 * n_words"),
    LabellingFunction("stutter", bad="n_stutters > 0.3 * n_words"),
    LabellingFunction(
        "sentences",
        bad="n_sentences < 0.01 * (n_words - 50)",
        good="n_sentences > 0.03 * n_words",
    ),
)


def compute_quality_signals(text: Column) -> Column:
    """Return a struct of the counts used by the labelling functions. ``text`` must not be null."""

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def build_signals(tokens: Column) -> Column:
        return F.struct(
            F.size(tokens).alias("n_words"),
            F.size(F.array_distinct(tokens)).alias("n_distinct"),
            _count_consecutive_repeats(tokens).alias("n_stutters"),
            count_matches(r"(?<!\S)[\p{L}'-]++[.,;:?!]?(?!\S)").alias("n_plain"),
            count_matches(r"[.?!]\s+\p{Lu}\p{Ll}").alias("n_sentences"),
            count_matches(r"[#*$%&|<>]").alias("n_symbols"),
            count_matches("!").alias("n_exclamations"),
            count_matches(r"\p{Lu}").alias("n_capitals"),
        )

    return let(extract_words(text), build_signals)


def apply_labelling_functions(
    docs: DataFrame, lfs: Sequence[LabellingFunction] = LABELLING_FUNCTIONS
) -> DataFrame:
    """Return ``doc_id``, ``text`` and the array of LF ``votes`` for each input row."""
    votes = (
        F.when(F.expr(lf.bad), BAD).when(F.expr(lf.good), GOOD).otherwise(ABSTAIN)
        for lf in lfs
    )
    signals = docs.select(
        "doc_id", "text", expand_struct_once(compute_quality_signals(text_or_empty()))
    )
    return signals.select("doc_id", "text", F.array(*votes).alias("votes"))


@dataclass(frozen=True)
class LabelModel:
    """Conditional vote probabilities ``chances[label, lf, vote]`` and the class ``prior``. Label 0 is bad and 1 is good."""

    chances: np.ndarray
    prior: np.ndarray

    @classmethod
    def fit(
        cls, patterns: np.ndarray, counts: np.ndarray, max_iter: int = 500
    ) -> "LabelModel":
        """Run EM on distinct vote patterns and their counts, initialised from the majority vote."""
        one_hot_votes = patterns[:, :, None] == np.array([BAD, ABSTAIN, GOOD])
        p_good = 0.5 + 0.5 * np.sign((patterns - ABSTAIN).sum(axis=1))
        for _ in range(max_iter):
            weights = np.stack([1 - p_good, p_good]) * counts
            vote_counts = np.einsum("tp,plv->tlv", weights, one_hot_votes) + 1
            model = cls(
                vote_counts / vote_counts.sum(axis=2, keepdims=True),
                (weights.sum(axis=1) + 1) / (counts.sum() + 2),
            )
            log_odds = model.prior_log_odds + (one_hot_votes * model.log_odds).sum(
                axis=(1, 2)
            )
            prev_p_good = p_good
            p_good = 0.5 + 0.5 * np.tanh(log_odds / 2)
            if np.allclose(prev_p_good, p_good, rtol=0, atol=1e-9):
                break
        return model

    @property
    def prior_log_odds(self) -> float:
        """The prior log odds that a document is good."""
        return float(np.log(self.prior[1] / self.prior[0]))

    @property
    def log_odds(self) -> np.ndarray:
        """The contribution of each (LF, vote) pair to the log odds that a document is good."""
        return np.log(self.chances[1] / self.chances[0])

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each LF, excluding abstentions."""
        joint = self.chances * self.prior[:, None, None]
        return (joint[0, :, BAD] + joint[1, :, GOOD]) / joint[:, :, [BAD, GOOD]].sum(
            axis=(0, 2)
        )

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good given its votes."""
        vote_log_odds = F.zip_with(
            typed_literal(self.log_odds.tolist(), "array<array<double>>"), votes, F.get
        )
        return 1 / (
            1
            + F.exp(
                -F.aggregate(
                    vote_log_odds, F.lit(self.prior_log_odds), lambda acc, x: acc + x
                )
            )
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A label model and the ``scorer`` trained on its soft labels. ``scorer`` is None if there was no training data."""

    label_model: LabelModel
    scorer: LogisticRegressionModel | None

    def classify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (probability that the full text is good) and ``kept`` (score >= 0.5) per row.

        Null texts and texts with no tokens score 0; without a scorer all others score 0.5. Very long texts, null ids
        and duplicate rows are scored normally, extra columns are ignored, and empty input gives an empty result.
        """
        df = _with_hashed_features(docs.select("doc_id", "text"))
        probability = F.lit(0.5)
        if self.scorer:
            df = self.scorer.transform(df)
            probability = vector_to_array("probability")[1]
        score = F.when(F.col("text").rlike(_TOKEN_PATTERN), probability).otherwise(0.0)
        return df.select("doc_id", score.alias("score")).selectExpr(
            "*", "score >= 0.5 AS kept"
        )


def fit_quality(
    docs: DataFrame,
    lfs: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    max_training_docs: int = MAX_TRAINING_DOCS,
    seed: int = SEED,
) -> QualityClassifier:
    """Fit the label model on the votes of all documents, and the scorer on at most ``max_training_docs`` of them."""
    if not 0 < len(lfs) <= MAX_LABELLING_FUNCTIONS:
        raise ValueError(f"Give 1 to {MAX_LABELLING_FUNCTIONS} labellers.")
    pattern_counts = (
        apply_labelling_functions(docs, lfs).groupBy("votes").count().collect()
    )
    pattern_counts.sort()
    patterns = np.array([row.votes for row in pattern_counts], int).reshape(
        -1, len(lfs)
    )
    label_model = LabelModel.fit(
        patterns, np.array([row["count"] for row in pattern_counts], float)
    )

    sample = sample_training_documents(
        docs, docs.select("doc_id").dropna().distinct(), max_training_docs, seed
    )
    labelled = apply_labelling_functions(sample, lfs).select(
        "text", label_model.posterior(F.col("votes")).alias("good")
    )
    examples = stored(
        _with_hashed_features(labelled).select("features", "good"), "quality-examples"
    )
    if examples.isEmpty():
        return QualityClassifier(label_model, None)
    weighted = examples.selectExpr(
        "features", "stack(2, 1D, good, 0D, 1 - good) AS (label, weight)"
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=0.01,
        elasticNetParam=0.8,
        maxIter=30,
        family="binomial",
    )
    return QualityClassifier(label_model, estimator.fit(weighted))


def _count_consecutive_repeats(tokens: Column) -> Column:
    return F.size(F.filter(tokens, lambda token, i: token == F.get(tokens, i - 1)))


def _with_hashed_features(df: DataFrame) -> DataFrame:
    """Add ``features``: L2-normalised hashed counts of words, numbers, punctuation runs and consecutive repeats."""
    tokens = let(
        F.regexp_extract_all(text_or_empty(), F.lit(_TOKEN_PATTERN), 0),
        lambda matches: F.concat(
            matches,
            F.array_repeat(
                F.lit(_REPEATED_TOKEN_MARKER), _count_consecutive_repeats(matches)
            ),
        ),
    )
    hashing_tf = HashingTF(
        numFeatures=N_FEATURES, inputCol="tokens", outputCol="counts"
    )
    term_counts = hashing_tf.transform(df.withColumn("tokens", tokens))
    return Normalizer(inputCol="counts", outputCol="features").transform(term_counts)
