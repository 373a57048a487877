"""Tests for the tokenizer that strips variant suffixes from API call names."""

import json
import re
from itertools import product

from pyspark.sql import functions as F

from callgram.execution import create_local_df
from callgram.functions import text, tokenizers


def test_strips_exactly_one_suffix_from_padded_and_unpadded_calls(spark):
    fragments = ["", "a", "w", "ex", "e", "x", ",", " ", "\n", "\u3000", "é"]
    sequences = sorted({"".join(parts) for parts in product(fragments, repeat=4)})
    df = create_local_df(spark, [(None,), *zip(sequences)], "api STRING")
    actual = dict(df.select("api", tokenizers.split_base_calls(F.col("api"))).collect())
    assert actual.pop(None) is None and len(actual) == len(sequences)
    for api, calls in actual.items():
        stems = (
            re.sub(r"(?:ex|a|w)\Z", "", call.strip(text.WHITE_SPACE), count=1)
            for call in api.split(",")
        )
        assert calls == [stem for stem in stems if stem]


def test_unpadded_calls_skip_per_token_trimming(spark, monkeypatch):
    monkeypatch.setattr(
        text, "strip", lambda call: F.raise_error("stripped").cast("string")
    )
    df = create_local_df(spark, [("opena,readex,w",)], "api STRING")
    assert df.select(tokenizers.split_base_calls(F.col("api"))).first()[0] == [
        "open",
        "read",
    ]


def test_loads_tokenizer_serialized_with_unoptimized_expression(spark):
    def tokenize_unoptimized(api):
        stems = F.transform(
            F.split(api, ","),
            lambda call: F.regexp_replace(text.strip(call), r"(?:ex|a|w)\z", ""),
        )
        return F.array_remove(stems, "")

    saved_spec = json.loads(tokenizers.serialize_tokenizer(tokenize_unoptimized)) | {
        "function": "callgram.functions.tokenizers:split_base_calls"
    }
    assert (
        tokenizers.deserialize_tokenizer(json.dumps(saved_spec))
        is tokenizers.split_base_calls
    )
