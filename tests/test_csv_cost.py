"""Test how often CSV input is scanned, and record counts for edge-case files. All lines below are synthetic."""

import pytest

from foldsmith.errors import InvalidDataError
from foldsmith.plans.ingest import ingest_csv, line_outcomes
from foldsmith.sources import csv_lines
from foldsmith.sources.csv_tables import (
    DECIMAL,
    INTEGER,
    TEXT,
    Layout,
    _parse_fields_sql,
)
from tests.helpers import physical_plan, count_input_rows, session_settings

NOTES_LAYOUT = Layout({"id": INTEGER, "note": TEXT}, by_name=True, key="id")
LINES_SCHEMA = "line_id bigint, file_name string, line_no bigint, line_text string"


def write_files(directory, *texts: str) -> str:
    directory.mkdir()
    for i, text in enumerate(texts):
        (directory / f"{i}.csv").write_text(text)
    return str(directory)


def test_counts_do_not_rescan_written_records(spark, tmp_path):
    lines = [
        (line_no, "a.csv", line_no, f"{line_no},x" if line_no > 1 else "id,note")
        for line_no in range(1, 1001)
    ]
    spark.createDataFrame(lines, LINES_SCHEMA).write.parquet(str(tmp_path / "lines"))
    lines_df = spark.read.parquet(str(tmp_path / "lines"))
    csv_input = csv_lines.CsvInput(
        lines_df, spark.createDataFrame(lines[:1], LINES_SCHEMA)
    )
    assert count_input_rows(
        spark, lambda: ingest_csv(spark, csv_input, NOTES_LAYOUT, str(tmp_path / "out"))
    ) == len(lines)


def test_detects_open_quotes_in_line_counting_pass(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", "id,note\n" + '1,"a\nb"\n' * 500)
    # One scan of the source text, then four of its copy: line numbers, quotes, multiline records and the header.
    assert (
        count_input_rows(spark, lambda: csv_lines.read_files(spark, input_dir))
        <= 5 * 1001
    )


@pytest.mark.parametrize(
    ("kind", "values"), [(TEXT, ["a", None]), (INTEGER, [1, None, None]), (DECIMAL, [])]
)
def test_parses_only_fields_of_requested_type(spark, kind, values):
    """The record contains a null and an invalid number, and is missing its last field."""
    record_df = spark.sql("SELECT array('a', '1', NULL, 'x') AS fields")
    assert (
        record_df.selectExpr(
            _parse_fields_sql(kind, [TEXT, INTEGER, TEXT, INTEGER, INTEGER])
        ).first()[0]
        == values
    )


@pytest.mark.parametrize(
    ("texts", "outcomes"),
    [
        (["id,note\n"], []),
        (["id,note\n\n", "", "note,id"], []),
        (
            ["id,note\nx,1\n2,a,b\n"],
            [(None, "bad_number", None), (2, "malformed", None)],
        ),
        (
            ['id,note\n1,"a\n\nb"\n1,"a\n\nb"\n,\n', "note,id\nNA,2\n\nc,3,x\n"],
            [
                (1, "ok", "a\n\nb"),
                (1, "ok", "a\n\nb"),
                (None, "ok", None),
                (2, "ok", None),
                (3, "malformed", None),
            ],
        ),
    ],
    ids=["only a header", "empty files", "nothing accepted", "gaps and repeats"],
)
def test_every_record_is_counted_once(spark, tmp_path, texts, outcomes):
    report = ingest_csv(
        spark, write_files(tmp_path / "in", *texts), NOTES_LAYOUT, str(tmp_path / "out")
    )
    n_accepted = sum(status == "ok" for _, status, _ in outcomes)
    assert report["counts"].collect() == [
        (len(outcomes), n_accepted, len(outcomes) - n_accepted)
    ]
    assert sorted(
        map(tuple, line_outcomes(report, "id").collect()), key=repr
    ) == sorted(outcomes, key=repr)


@pytest.mark.parametrize("texts", [[], [""]], ids=["no files", "an empty file"])
def test_rejects_empty_input(spark, tmp_path, texts):
    with pytest.raises(InvalidDataError, match="no header line"):
        ingest_csv(
            spark,
            write_files(tmp_path / "in", *texts),
            NOTES_LAYOUT,
            str(tmp_path / "out"),
        )


def test_reads_multiline_header_across_splits(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", 'id,"long\nnote"\n1,a\n', '"long\nnote",id\n"b\nc",2\n'
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 4}):
        csv_input = csv_lines.read_files(spark, input_dir)
    assert csv_input.names == ["id", "long\nnote"]
    assert sorted(row.fields for row in csv_input.records().collect()) == [
        ["1", "a"],
        ["2", "b\nc"],
    ]


@pytest.mark.parametrize(("limit", "joins"), [(0, 3), (1, 2), (2, 1), (3, 0)])
def test_broadcasts_lookups_only_within_row_limit(
    spark, tmp_path, monkeypatch, without_automatic_broadcast, limit, joins
):
    """The lookups cover one file with reordered columns, two splits and three lines of a multiline record."""
    monkeypatch.setattr(csv_lines, "BROADCAST_ROWS", limit)
    input_dir = write_files(tmp_path / "in", 'id,note\n1,"a\n\nb"\n', "note,id\nc,2\n")
    records_df = csv_lines.read_files(spark, input_dir).records()
    assert physical_plan(records_df).count("SortMergeJoin") == joins
    assert sorted(row.fields for row in records_df.collect()) == [
        ["1", "a\n\nb"],
        ["2", "c"],
    ]
