"""Persistable pipeline stages that vectorize raw sequences and decode class names for any Spark ML classifier."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, HasProbabilityCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgram.errors import DataQualityError
from callgram.functions import tokenizers
from callgram.functions.expressions import eval_once
from callgram.functions.scores import argmax
from callgram.operators.features import Featurizer, decode_label
from callgram.operators.vocabulary import Vocabulary, fit_vocabulary, with_vector


class _TermParams(
    HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    tokenizer = Param(
        Params._dummy(),
        "tokenizer",
        "the tokenizer's saved form; null for the usual one",
    )
    ngramRange = Param(
        Params._dummy(),
        "ngramRange",
        "least and most calls in a term",
        TypeConverters.toListInt,
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(inputCol="api", outputCol="vector")


class SequenceVectorizerModel(Model, _TermParams):
    """Converts the sequence column ``api`` to a ``SparseVector`` of vocabulary term counts in ``vector``."""

    terms = Param(
        Params._dummy(),
        "terms",
        "the sorted terms that are counted",
        TypeConverters.toListString,
    )

    def __init__(self, vocabulary: Vocabulary = Vocabulary(())) -> None:
        super().__init__()
        self._set(
            terms=vocabulary.terms,
            ngramRange=vocabulary.ngram_range,
            tokenizer=vocabulary.tokenizer,
        )

    @property
    def vocabulary(self) -> Vocabulary:
        """The terms with their n-gram range and tokenizer."""
        terms, ngram_range, tokenizer = map(
            self.getOrDefault, ("terms", "ngramRange", "tokenizer")
        )
        return Vocabulary(tuple(terms), tuple(ngram_range), tokenizer)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_vector(
            dataset, self.vocabulary, self.getInputCol(), self.getOutputCol()
        )


class SequenceVectorizer(Estimator, _TermParams):
    """Fits a vocabulary using a ``Featurizer``'s settings. Rejects a tokenizer that cannot be deserialized."""

    vocabSize = Param(
        Params._dummy(),
        "vocabSize",
        "how many frequent terms are kept",
        TypeConverters.toInt,
    )

    def __init__(self, featurizer: Featurizer = Featurizer()) -> None:
        super().__init__()
        serialized_tokenizer = tokenizers.serialize_tokenizer(featurizer.tokenizer)
        tokenizers.deserialize_tokenizer(serialized_tokenizer)
        self._set(
            vocabSize=featurizer.size,
            ngramRange=featurizer.ngram_range,
            tokenizer=serialized_tokenizer,
        )

    def _fit(self, dataset: DataFrame) -> SequenceVectorizerModel:
        size, ngram_range, tokenizer = map(
            self.getOrDefault, ("vocabSize", "ngramRange", "tokenizer")
        )
        sequences = dataset.select(F.col(self.getInputCol()).alias("api")).dropna()
        vocabulary = fit_vocabulary(
            sequences,
            size,
            tuple(ngram_range),
            tokenizers.deserialize_tokenizer(tokenizer),
        )
        if not len(vocabulary):
            raise DataQualityError(
                "There are no labelled samples with terms to learn from."
            )
        return self._copyValues(SequenceVectorizerModel(vocabulary))


class ClassDecoder(
    Transformer, HasProbabilityCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Converts a classifier's ``probability`` vector to a ``probabilities`` array and the ``predicted`` class."""

    classes = Param(
        Params._dummy(),
        "classes",
        "the class of each label",
        TypeConverters.toListString,
    )

    def __init__(self, classes: Sequence[str] = ()) -> None:
        super().__init__()
        self._set(classes=list(classes))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        classes = self.getOrDefault("classes")
        probabilities = F.slice(
            vector_to_array(F.col(self.getProbabilityCol())), 1, len(classes)
        )
        scored = dataset.select("*", eval_once(probabilities).alias("probabilities"))
        return scored.withColumn(
            "predicted", decode_label(argmax("probabilities"), classes)
        )
