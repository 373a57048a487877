"""Test each stage of the corpus pipeline."""

from pathlib import Path

import pytest

import corpus_pipeline
from callgram.llm.mixing import MixtureSampler
from callgram.llm.tables import read_documents, read_labels
from tests.comparison import assert_same_rows
from tests.llm.test_near_dedup import brute_force_duplicate_groups
from tests.llm.texts import EDGE_CASE_TEXTS, make_edge_case_documents_df


def read_stage_tables(spark, work_dir):
    (run_dir,) = Path(work_dir).iterdir()
    return [
        spark.read.parquet(f"{run_dir}/{name}/v1/rows")
        for name, _ in corpus_pipeline.STAGES
    ]


def test_each_stage_processes_previous_stage_output(spark, small_dir, work_dir):
    encoded = corpus_pipeline.run(spark, small_dir, work_dir).collect()
    docs = read_documents(spark, small_dir)
    tables = read_stage_tables(spark, work_dir)
    assert [table.columns for table in tables[:-1]] == [docs.columns] * 4
    raw, non_toxic, exact_deduped, near_deduped, sampled = (
        set(table.collect()) for table in (docs, *tables[:-1])
    )
    assert raw > non_toxic > exact_deduped > near_deduped > sampled

    toxic_by_id = {
        row.doc_id: row.toxic for row in read_labels(spark, small_dir).collect()
    }
    dropped_labels = [
        toxic_by_id[row.doc_id] for row in raw - non_toxic if row.doc_id in toxic_by_id
    ]
    assert sum(dropped_labels) > 0.6 * sum(
        toxic_by_id.values()
    ) and dropped_labels.count(0) < 0.02 * len(toxic_by_id)
    assert exact_deduped == set({row.text: row for row in sorted(non_toxic)}.values())
    roots = {
        doc_id
        for doc_id, *_, kept in brute_force_duplicate_groups(exact_deduped, 5, 80)
        if kept
    }
    assert {row.doc_id for row in near_deduped} == roots
    assert sorted(row.doc_id for row in encoded) == sorted(
        row.doc_id for row in sampled
    )
    assert all(row.n_tokens == len(row.ids) and row.ids[-1] == 2 for row in encoded)


@pytest.mark.filterwarnings("ignore::callgram.llm.mixing.MissedTargetWarning")
@pytest.mark.parametrize("n_rows", [0, 100])
def test_handles_edge_case_and_empty_tables(
    spark, tiny_dir, tmp_path, work_dir, n_rows
):
    docs = make_edge_case_documents_df(spark).limit(n_rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    read_labels(spark, tiny_dir).filter("toxic = 0").limit(n_rows).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path), work_dir).isEmpty() == (
        n_rows == 0
    )
    non_toxic_df, exact_deduped_df, near_deduped_df, sampled_df, encoded_df = (
        read_stage_tables(spark, work_dir)
    )
    assert_same_rows(non_toxic_df, docs)
    assert_same_rows(exact_deduped_df, docs.filter("text IS NOT NULL").distinct())
    assert_same_rows(
        near_deduped_df,
        exact_deduped_df.filter(f"NOT doc_id <=> {EDGE_CASE_TEXTS.index('one two')}"),
    )
    assert_same_rows(
        sampled_df.select("doc_id"),
        MixtureSampler().decide(near_deduped_df).filter("kept").select("doc_id"),
    )
    assert_same_rows(encoded_df.select("doc_id"), sampled_df.select("doc_id"))


def test_resumed_run_skips_completed_stages_unless_input_changed(
    spark, tiny_dir, small_dir, work_dir, monkeypatch
):
    input_counts = []

    def keep_first_half(spark, docs, sf_dir):
        input_counts.append(docs.count())
        if len(input_counts) == 2:
            raise InterruptedError
        return docs.orderBy("doc_id").limit(input_counts[-1] // 2)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", keep_first_half), ("second", keep_first_half)],
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, tiny_dir, work_dir)
    output_counts = [
        corpus_pipeline.run(spark, input_dir, work_dir).count()
        for input_dir in (tiny_dir, tiny_dir, small_dir)
    ]
    assert (output_counts, input_counts) == ([50, 50, 250], [200, 100, 100, 1_000, 500])
