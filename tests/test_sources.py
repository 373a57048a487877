"""Tests for readers, writers, output publishing and ``KeyedTable``. All file contents and hashes are synthetic."""

import re
from pathlib import Path

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from callgram.errors import MissingInputError, OutputExistsError
from callgram.execution import create_local_df
from callgram.plans import preparation, preparation_sql
from callgram.sources import raw_files
from callgram.sources.csv_files import load_dataset, read_csv, save_dataset, write_csv
from callgram.sources.keyed_table import KeyedTable
from callgram.sources.outputs import Existing, append_log, publish
from callgram.sources.tables import read_table
from tests.comparison import assert_matches_sql, assert_same_rows

EDGE_CASE_TEXT_STRATEGY = st.none() | st.text(' \t\r\n",\\#\0a') | st.text()


@given(
    rows=st.lists(
        st.tuples(EDGE_CASE_TEXT_STRATEGY, EDGE_CASE_TEXT_STRATEGY), min_size=20
    )
)
@example(
    rows=[(None, ""), ("", None), (None, None), ("a", '"\0'), ("\r\n", "x" * 2_000_000)]
)
def test_csv_round_trips_arbitrary_text(spark, work_dir, rows):
    save_dataset(
        create_local_df(spark, rows, "a STRING, b STRING"), work_dir, Existing.OVERWRITE
    )
    assert_same_rows(load_dataset(spark, work_dir, "a STRING, b STRING"), rows)


@given(
    texts=st.lists(
        EDGE_CASE_TEXT_STRATEGY.map(lambda text: text and re.sub("[\r\n]", "", text)),
        min_size=40,
    )
)
def test_csv_without_embedded_newlines_is_splittable(spark, work_dir, configure, texts):
    rows = [(text, i, text) for i, text in enumerate(texts)]
    save_dataset(
        create_local_df(spark, rows, "a STRING, n INT, b STRING").coalesce(1),
        work_dir,
        Existing.OVERWRITE,
    )
    configure({"spark.sql.files.maxPartitionBytes": "100"})
    loaded_df = load_dataset(spark, work_dir, "a STRING, n INT, b STRING")
    assert loaded_df.rdd.getNumPartitions() > 1
    assert_same_rows(loaded_df, rows)


def test_save_dataset_respects_save_mode(spark, work_dir):
    def save_and_count(n_rows, if_exists):
        save_dataset(spark.range(n_rows), work_dir, if_exists)
        return load_dataset(spark, work_dir, "id BIGINT").count()

    assert [
        save_and_count(1, "error"),
        save_and_count(2, "keep"),
        save_and_count(3, "overwrite"),
    ] == [1, 1, 3]
    with pytest.raises(OutputExistsError):
        save_and_count(4, "error")
    with pytest.raises(ValueError, match="append"):
        save_and_count(5, "append")


def test_interrupted_write_is_not_published_and_no_files_are_deleted(spark, work_dir):
    def write_then_fail(output_dir):
        write_csv(spark.range(7), f"{output_dir}/rows")
        raise InterruptedError

    save_dataset(spark.range(1), work_dir)
    with pytest.raises(InterruptedError):
        publish(spark, work_dir, write_then_fail, Existing.OVERWRITE)
    assert load_dataset(spark, work_dir, "id BIGINT").count() == 1
    existing_paths = set(Path(work_dir).rglob("*"))
    save_dataset(spark.range(2), work_dir, Existing.OVERWRITE)
    assert load_dataset(spark, work_dir, "id BIGINT").count() == 2
    assert existing_paths < set(Path(work_dir).rglob("*"))


def test_missing_input_error_includes_input_name(spark, work_dir):
    with pytest.raises(MissingInputError, match="data set"):
        load_dataset(spark, work_dir, "id BIGINT")
    with pytest.raises(MissingInputError, match="import_lists"):
        preparation.prepare_dataset(spark, work_dir)
    with pytest.raises(MissingInputError, match="trace files"):
        raw_files.read_trace_files(spark, work_dir)


def test_read_csv_rejects_header_schema_mismatch(spark, tmp_path):
    (tmp_path / "feed.csv").write_text("class,api\nworm,open\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|header"):
        read_csv(
            spark, str(tmp_path / "feed.csv"), "api STRING, class STRING"
        ).collect()


def test_feeds_support_csv_format(spark, tiny_dir, tmp_path):
    for name in ("import_lists", "call_counts", "count_labels"):
        write_csv(read_table(spark, tiny_dir, name), f"{tmp_path}/{name}.csv")
    assert_matches_sql(
        preparation.prepare_import_source(spark, str(tmp_path)),
        preparation_sql.IMPORT_SOURCE,
        tiny_dir,
    )
    assert_matches_sql(
        preparation.prepare_count_source(spark, str(tmp_path)),
        preparation_sql.COUNT_SOURCE,
        tiny_dir,
    )


def test_count_csv_infers_call_columns_from_header(spark, tmp_path):
    (tmp_path / "call_counts.csv").write_bytes(
        b"sha256,open.file,malware,read\r\nh1,2,1,0\r\nh2,3\r\n"
    )
    counts_df = read_table(spark, str(tmp_path), "call_counts")
    assert counts_df.columns == ["sha256", "open.file", "malware", "read"]
    assert_same_rows(counts_df, [("h1", 2, 1, 0), ("h2", 3, None, None)])


def test_read_import_feeds_assigns_ids_in_file_order(spark, tmp_path):
    (tmp_path / "share.csv").write_bytes(
        b'file,api,class\r\nb,"open,read",Worm\r\na,send,\r\n'
    )
    (tmp_path / "sample.csv").write_text("file,api,class\na,send,worm\n")
    assert_same_rows(
        raw_files.read_import_feeds(
            spark, f"{tmp_path}/share.csv", f"{tmp_path}/sample.csv"
        ),
        [
            (0, "share", "b", "open,read", "Worm"),
            (2, "share", "a", "send", None),
            (1, "sample", "a", "send", "worm"),
        ],
    )


def test_read_trace_delivery_preserves_empty_labels_and_skips_blank_label_lines(
    spark, tmp_path
):
    (tmp_path / "lines.txt").write_text("open read\n\nsend\nclose\n")
    (tmp_path / "labels.csv").write_bytes(
        b'class\r\nWorm\r\n""\r\n\r\n"trojan, ""old"""\r\n'
    )
    lines_df, labels_df = raw_files.read_trace_delivery(
        spark, f"{tmp_path}/lines.txt", f"{tmp_path}/labels.csv"
    )
    assert [row.line for row in lines_df.orderBy("line_id").collect()] == [
        "open read",
        "",
        "send",
        "close",
    ]
    assert [row["class"] for row in labels_df.orderBy("label_id").collect()] == [
        "Worm",
        None,
        'trojan, "old"',
    ]


def test_read_trace_files_preserves_line_order_across_splits(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    (tmp_path / "7.txt").write_text(
        "".join(f" call{i}  x\r\n\xa0\n" for i in range(200))
    )
    (tmp_path / "12").write_text("\nlast line\twithout end")
    (tmp_path / "13.txt").write_text("")
    expected = [(7, i, f"call{i},,x", 3) for i in range(200)] + [
        (12, 0, "last,line\twithout,end", 3)
    ]
    assert_same_rows(raw_files.read_trace_files(spark, str(tmp_path)), expected)


def test_keyed_table_returns_latest_row_per_key_and_ignores_replays(spark, work_dir):
    schema = "part STRING, key INT, value STRING"
    table = KeyedTable(spark, work_dir, schema, ["part", "key"], ["part"])
    assert table.read().isEmpty()
    table.upsert(
        create_local_df(
            spark, [("a", 1, "old"), ("a", None, "old"), ("007", 1, "kept")], schema
        ),
        0,
    )
    for _ in range(2):
        table.upsert(
            create_local_df(spark, [("a", 1, None), ("a", None, "new")], schema), 1
        )
    assert_same_rows(
        table.read(), [("a", 1, None), ("a", None, "new"), ("007", 1, "kept")]
    )

    table.compact()
    table.upsert(create_local_df(spark, [("a", 1, "replayed")], schema), 0)
    table.upsert(create_local_df(spark, [("b", 2, "added")], schema), 2)
    assert_same_rows(
        table.read(),
        [("a", 1, None), ("a", None, "new"), ("007", 1, "kept"), ("b", 2, "added")],
    )
    assert all("_snapshots/v1/" in file for file in table.read().inputFiles())


def test_append_log_preserves_existing_entries(spark, work_dir):
    for _ in range(2):
        append_log(spark.range(3), work_dir)
    assert (
        spark.read.parquet(work_dir).select("id", "logged_at").distinct().count() == 6
    )
