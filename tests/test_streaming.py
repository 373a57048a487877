"""Streaming jobs match the batch result regardless of arrival order, including after crash recovery."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from callgram.plans import evaluation_sql, features_sql, preparation_sql, streams_sql
from callgram.plans.inputs import load_model
from callgram.sources.keyed_table import KeyedTable
from callgram.streaming import jobs
from callgram.streaming.sources import read_stream, replay_table
from tests import odd_tables
from tests.comparison import assert_matches_sql, assert_same_rows


def write_table_parts(output_dir: Path, name: str, parts: range) -> None:
    """Write the given quarters of a table as Parquet files, in descending id order to simulate late-arriving data."""
    table = odd_tables.table(name)
    table, size = (
        table.sort_by([(table.column_names[name == "epoch_log"], "descending")]),
        table.num_rows // 4 + 1,
    )
    output_dir.mkdir(exist_ok=True)
    for part in parts:
        pq.write_table(table.slice(part * size, size), output_dir / f"{part}.parquet")


@pytest.mark.parametrize(
    ("name", "job", "statement"),
    [
        ("import_lists", jobs.import_source, preparation_sql.FIRST_SUBMISSIONS),
        ("corpus", jobs.term_frequencies, features_sql.TERM_FREQUENCIES),
        (
            "fold_logits",
            partial(jobs.run_scores, n_classes=8),
            evaluation_sql.RUN_SCORES,
        ),
        ("epoch_log", jobs.early_stopping, streams_sql.STOP_DECISIONS),
        ("explanation_files", jobs.explanation_store, streams_sql.LATEST_FILES),
    ],
    ids=["imports", "terms", "scores", "stopping", "explanations"],
)
def test_reprocessing_uncommitted_batch_is_idempotent(
    spark, odd_dir, tmp_path, monkeypatch, name, job, statement
):
    def run_job():
        return job(
            read_stream(spark, f"{tmp_path}/inbox", name, 1), folder=f"{tmp_path}/job"
        ).result()

    original_upsert = KeyedTable.upsert

    def crash_after_second_batch(table, rows, revision):
        original_upsert(table, rows, revision)
        if revision == 1:
            raise InterruptedError

    write_table_parts(tmp_path / "inbox", name, range(3))
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(KeyedTable, "upsert", crash_after_second_batch)
        run_job()
    write_table_parts(tmp_path / "inbox", name, range(3, 4))
    assert_matches_sql(run_job(), statement, odd_dir)


def test_import_lists_are_written_exactly_once_across_restarts(
    spark, odd_dir, tmp_path
):
    for parts in (range(2), range(0), range(2, 4)):
        write_table_parts(tmp_path / "inbox", "import_lists", parts)
        result_df = jobs.clean_imports(
            read_stream(spark, f"{tmp_path}/inbox", "import_lists", 1),
            f"{tmp_path}/job",
        ).result()
    assert_same_rows(
        result_df.select("row_id"), odd_tables.table("import_lists").select(["row_id"])
    )
    assert_same_rows(
        result_df.select("quarantined", "reason").distinct(),
        [(False, None), (True, "no_calls"), (True, "no_class")],
    )
    assert_matches_sql(
        result_df.filter("NOT quarantined").drop("reason", "quarantined"),
        streams_sql.USABLE_IMPORT_LISTS,
        odd_dir,
    )


def test_running_stream_scores_new_files(spark, odd_dir, tmp_path):
    write_table_parts(tmp_path / "inbox", "trace_lines", range(1))
    stream_df = read_stream(spark, f"{tmp_path}/inbox", "trace_lines")
    model = load_model(spark, odd_dir, "boosted")
    job = jobs.score_traces(
        stream_df, model, f"{tmp_path}/job", every="100 milliseconds"
    )
    try:
        job.query.processAllAvailable()
        write_table_parts(tmp_path / "upload", "trace_lines", range(1, 4))
        for staged_file in (tmp_path / "upload").iterdir():
            (tmp_path / "inbox" / staged_file.name).hardlink_to(staged_file)
        job.query.processAllAvailable()
        assert_matches_sql(job.read(), streams_sql.TRACE_VERDICTS, odd_dir)
    finally:
        job.query.stop()


@pytest.mark.parametrize("many_files", [False, True])
def test_replay_table_produces_multiple_micro_batches(
    spark, odd_dir, tmp_path, many_files
):
    write_table_parts(tmp_path / "import_lists.parquet", "import_lists", range(4))
    job = jobs.clean_imports(
        replay_table(spark, str(tmp_path) if many_files else odd_dir, "import_lists"),
        f"{tmp_path}/job",
    )
    assert job.result().count() == odd_tables.table("import_lists").num_rows
    assert job.query.lastProgress.batchId >= 2
