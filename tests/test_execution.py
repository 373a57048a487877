"""Tests for size limits, checkpointing, and ranking under data skew."""

import os
import random
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import callgram
from callgram.errors import TooLargeError
from callgram.execution import (
    collect_bounded,
    collect_if_small,
    create_local_df,
    broadcast_if_small,
)
from callgram.operators.joins import salted_join
from callgram.operators.ranking import top_per_group, with_position
from callgram.session import new_scratch_path
from tests.comparison import assert_same_rows


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert collect_bounded(spark.range(5), 5, "rows").num_rows == 5
    with pytest.raises(TooLargeError, match="at most 5 rows"):
        collect_bounded(spark.range(6), 5, "rows")


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(("limit", "broadcast"), [(10, True), (9, False)])
def test_broadcast_if_small_respects_row_limit(spark, capsys, limit, broadcast):
    joined_df = spark.range(100).join(broadcast_if_small(spark.range(10), limit), "id")
    assert ("BroadcastHashJoin" in get_query_plan(joined_df, capsys)) == broadcast
    assert joined_df.count() == 10


def test_collect_if_small_respects_byte_limit(spark, monkeypatch):
    monkeypatch.setattr("callgram.execution.BROADCAST_BYTES", 1_000)
    narrow, wide = (
        collect_if_small(spark.range(3).selectExpr(f"repeat('x', {n}) AS text"))
        for n in (10, 500)
    )
    assert (narrow.num_rows, wide) == (3, None)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    first_path = new_scratch_path(spark, "x")
    second_path = new_scratch_path(spark, "x")
    assert first_path != second_path
    assert first_path.startswith(
        checkpoint_dir or spark.sparkContext.getCheckpointDir()
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_with_position_is_exact_when_skewed_group_spans_partitions(spark):
    rng = random.Random(1)
    rows = [
        ("hot" if i % 10 else f"cold{i % 70}", rng.getrandbits(63) - 2**62)
        for i in range(3_000)
    ]
    ranked_df = with_position(
        create_local_df(spark, rows, "name STRING, id BIGINT"), ["name"], [F.desc("id")]
    )
    groups = {
        name: sorted((key for group, key in rows if group == name), reverse=True)
        for name in dict(rows)
    }
    assert_same_rows(
        ranked_df,
        [
            (name, key, i, len(keys))
            for name, keys in groups.items()
            for i, key in enumerate(keys)
        ],
    )
    assert (
        ranked_df.filter("name = 'hot'")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("k", [3, 1_000, 1_100])
def test_top_per_group_avoids_sorting_full_group_in_one_task(spark, capsys, k):
    top_df = top_per_group(
        spark.range(2_400).selectExpr("id % 2 AS side", "id"), ["side"], ["id"], k
    )
    plan = get_query_plan(top_df, capsys)
    assert f"{k}, Partial" in plan or "Window" not in plan
    assert_same_rows(top_df, [(i % 2, i, i // 2 + 1) for i in range(2 * k)])


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join_and_distributes_hot_key(spark, how):
    skewed_df = spark.range(900).selectExpr(
        "id", "CASE WHEN id % 3 > 0 THEN 1 WHEN id % 2 > 0 THEN id END AS key"
    )
    lookup_df = spark.range(400).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(skewed_df, lookup_df, ["key"], "id", how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    assert max(joined_df.rdd.glom().map(len).collect()) < 300


def test_workers_run_without_package_installed(tiny_dir, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(callgram.__file__).parents[1])!r})
from callgram.plans.scoring import score_net
from callgram.session import build_session
spark = build_session("local[2]", {{"spark.checkpoint.dir": {str(tmp_path / "shared folder")!r}}})
print(score_net(spark, {tiny_dir!r}).where("predicted IS NOT NULL").count())
"""
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    result = subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        env=env,
        capture_output=True,
        timeout=300,
    )
    assert result.returncode == 0, result.stderr.decode()[-2_000:]
    assert int(result.stdout.split()[-1]) > 0
