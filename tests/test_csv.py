"""Test CSV parsing and ingestion. The malformed lines below are synthetic test data."""

import csv
import random
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest

from foldsmith import Roles
from foldsmith.errors import InvalidDataError
from foldsmith.plans.ingest import ingest_csv, line_outcomes
from foldsmith.queries import ingestion
from foldsmith.sources.csv_lines import MISSING_TOKENS, read_files
from foldsmith.sources.csv_tables import (
    BINARY_LABEL,
    DECIMAL,
    FLAG,
    INTEGER,
    POSITIVE_INTEGER,
    TEXT,
    Layout,
    infer_types,
)
from foldsmith.sources.tables import load
from tests.helpers import (
    physical_plan,
    read_pandas,
    session_settings,
    to_pandas,
    read_report_table,
)

SALES_LAYOUT = Layout(
    {"price": POSITIVE_INTEGER, "rooms": INTEGER, "area": DECIMAL, "note": TEXT},
    "price",
    drop=["absent"],
)
SALE_LINES = {
    "100,3,1.5,plain": ("ok", 100, 3, 1.5, "plain"),
    ' +7 , -2 , .5e1 ," a, ""b"" \\"': ("ok", 7, -2, 5.0, ' a, "b" \\'),
    '"8",NA,"",na': ("ok", 8, None, None, "na"),
    '9,1,2.,5" pipe': ("ok", 9, 1, 2.0, '5" pipe'),
    '9,1,2,""""': ("ok", 9, 1, 2.0, '"'),
    f'9,1,2,"{"long, " * 50_000}"': ("ok", 9, 1, 2.0, "long, " * 50_000),
    "10": ("ok", 10, None, None, None),
    "1,2,3,x,": ("malformed",),
    '1,2,3,"never closed': ("malformed",),
    '1,2,3,"closed twice""': ("malformed",),
    "0,x,3,y": ("bad_target",),
    "1.0,1,1,y": ("bad_target",),
    " ": ("bad_target",),
    "5,2.0,1,y": ("bad_number",),
    "5,99999999999999999999,1,y": ("bad_number",),
    "5,2,inf,y": ("bad_number",),
    "5,2,1d,y": ("bad_number",),
    "5, NA,1,y": ("bad_number",),
}
FILINGS_LAYOUT = Layout(
    {"y": BINARY_LABEL, "a": DECIMAL, "flag": FLAG},
    "y",
    drop=["flag"],
    name_infinities=True,
    strict_quotes=False,
)
FILING_LINES = {
    "1,-1e-3,0": ("ok", 1, -0.001),
    "2,inf,0": ("bad_target",),
    "0,-INF,x": ("infinite",),
    "0,1e999,0": ("infinite",),
    "0,1,1.0": ("bad_number",),
    '0,"1,1': ("bad_number",),
}


def write_lines(directory: Path, file_name: str, lines) -> str:
    directory.mkdir(exist_ok=True)
    (directory / file_name).write_text("".join(f"{line}\r\n" for line in lines))
    return str(directory)


@pytest.mark.parametrize(
    ("layout", "lines"),
    [(SALES_LAYOUT, SALE_LINES), (FILINGS_LAYOUT, FILING_LINES)],
    ids=["sales", "filings"],
)
def test_lines_are_accepted_or_quarantined(spark, tmp_path, layout, lines):
    input_dir = write_lines(
        tmp_path / "in", "export.csv", ["Price?, Rooms (%),Lot.Area,a/b", "", *lines]
    )
    report = ingest_csv(
        spark, input_dir, replace(layout, multiline=False), str(tmp_path / "out")
    )
    n_columns = len(layout.kept) + 1
    assert [row[1:] for row in sorted(line_outcomes(report).collect())] == [
        (*outcome, *[None] * n_columns)[:n_columns] for outcome in lines.values()
    ]
    rejected = [
        (line_no, line)
        for line_no, (line, outcome) in enumerate(lines.items(), 3)
        if outcome[0] != "ok"
    ]
    assert (
        sorted(report["quarantine"].select("line_no", "line_text").collect())
        == rejected
    )
    assert report["quarantine"].first().file_name.endswith("export.csv")


def test_preserves_line_order_across_files_and_splits(spark, tmp_path):
    lines_by_file = {
        name: [f"{name} line {line_no}" for line_no in range(1, n_lines + 1)]
        for name, n_lines in (("a", 30), ("b", 900))
    }
    for name, lines in lines_by_file.items():
        input_dir = write_lines(tmp_path / "in", f"{name}.csv", lines)
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": 1000,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with session_settings(spark, small_split_conf):
        rows = sorted(read_files(spark, input_dir).lines.collect())
    assert [row.line_text for row in rows] == lines_by_file["a"] + lines_by_file["b"]
    assert [(row.line_id, row.line_no) for row in rows] == list(
        enumerate([*range(1, 31), *range(1, 901)], 1)
    )


def test_types_are_inferred_from_all_values(spark, tmp_path):
    lines = [
        'y?," a,b",Lot.Area,s',
        " 1 ,2,-inf,7",
        "0,NA,1,x",
        "1,2,3,4,too many",
        "9" * 20 + ",2,1,7",
        "1,3",
    ]
    input_dir = write_lines(tmp_path / "in", "export.csv", lines)
    assert [column[1:] for column in infer_types(read_files(spark, input_dir))] == [
        ("y?", "bigint", 0, 0),
        (" a,b", "double", 1, 0),
        ("Lot.Area", "double", 1, 0),
        ("s", "string", 1, 1),
    ]
    with pytest.raises(
        InvalidDataError, match="2 CSV records cannot be read, first line 4 "
    ):
        load(spark, input_dir, Roles("y?"))
    df = load(
        spark,
        input_dir,
        Roles("y?"),
        drop=["s", "absent"],
        quarantine=str(tmp_path / "out"),
    )
    rejected = read_report_table(tmp_path / "out", "quarantine")
    assert dict(zip(rejected.line_no, rejected.reason)) == {
        4: "malformed",
        5: "bad_number",
    }
    assert df.columns == ["row_id", "y?", " a,b", "Lot.Area"]
    assert sorted(df.collect()) == [
        (2, 1, 2.0, float("-inf")),
        (3, 0, None, 1.0),
        (6, 1, 3.0, None),
    ]


def test_reads_multiline_records_across_splits_and_matches_columns_by_name(
    spark, tmp_path
):
    rng, input_dir = random.Random(0), tmp_path / "in"
    notes = [
        "x" + "".join(rng.choices(["\n", "\r\n", '"', ",", ',"', "\\", "é "], k=n % 9))
        for n in range(300)
    ]
    rows = [
        {"price": price, "note": note, "tail": note[::-1]}
        for price, note in enumerate(notes)
    ]
    input_dir.mkdir()
    for name, columns, file_rows in (
        ("a", list(rows[0]), rows[:150]),
        ("b", list(rows[0])[::-1], rows[150:]),
    ):
        with (input_dir / f"{name}.csv").open("w", newline="") as file:
            writer = csv.DictWriter(file, columns)
            writer.writeheader()
            writer.writerows(file_rows)
    write_lines(input_dir, "c.csv", ["price,note,tail", '300,5" pipe,"a', 'b"'])
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        actual = sorted(load(spark, str(input_dir), Roles("price")).collect())
    assert [row[1:] for row in actual] == [
        *(tuple(row.values()) for row in rows),
        (300, '5" pipe', "a\r\nb"),
    ]


@pytest.mark.parametrize(
    ("lines", "message"),
    [
        (["price,size", "1,2"], "header of .*b.csv"),
        (["price,area", '1,"2', "3,4"], "b.csv ends inside"),
        (["price,area\r1,2"], "b.csv must end in a line feed"),
    ],
)
def test_rejects_files_that_cannot_be_parsed_safely(spark, tmp_path, lines, message):
    write_lines(tmp_path, "a.csv", ["price,area", "1,2"])
    with pytest.raises(InvalidDataError, match=message):
        load(spark, write_lines(tmp_path, "b.csv", lines), Roles("price"))


def test_reading_headers_does_not_rescan_files(spark, tmp_path):
    csv_input = read_files(spark, write_lines(tmp_path, "a.csv", ["price,area", "1,2"]))
    assert csv_input.names == ["price", "area"] and "FileScan" not in physical_plan(
        csv_input.headers
    )


def read_csv_records(data_dir: str, table_name: str) -> tuple[list[str], pd.DataFrame]:
    """Return the header and records parsed by ``csv.reader``, with a ``too_long`` column flagging extra fields."""
    lines = (
        read_pandas(data_dir, table_name).query("line_text != ''").set_index("line_id")
    )
    rows = {
        line_id: next(csv.reader([text])) for line_id, text in lines.line_text.items()
    }
    columns = rows[lines.index[0]]
    padded_rows = {
        line_id: [
            None if field in MISSING_TOKENS else field
            for field in (row + [""] * len(columns))[: len(columns)]
        ]
        + [len(row) > len(columns)]
        for line_id, row in rows.items()
        if lines.line_no[line_id] > 1
    }
    return columns, pd.DataFrame.from_dict(
        padded_rows, "index", columns=[*columns, "too_long"]
    )


@pytest.mark.parametrize(
    ("query", "table", "layout"),
    [
        (ingestion.ingest_firm_csv, "firm_csv", ingestion.FIRM_EXPORT),
        (ingestion.ingest_home_csv, "home_csv", ingestion.HOME_EXPORT),
    ],
    ids=["firms", "homes"],
)
def test_ingested_exports_match_stdlib_parser(spark, data_dir, query, table, layout):
    columns, records = read_csv_records(data_dir, table)
    raw_values = records[columns].set_axis(list(layout.fields), axis=1)
    numeric_columns = [
        name for name, field_type in layout.fields.items() if field_type != TEXT
    ]
    numeric_values = raw_values[numeric_columns].apply(pd.to_numeric, errors="coerce")
    target = numeric_values[layout.target]
    status_masks = {
        "malformed": records.too_long,
        "bad_target": ~(target.isin([0, 1]) if table == "firm_csv" else target > 0),
        "infinite" if table == "firm_csv" else "bad_number ": (
            numeric_values.abs() == float("inf")
        ).any(axis=1),
        "bad_number": (
            numeric_values.isna() & raw_values[numeric_values.columns].notna()
        ).any(axis=1),
        "ok": True,
    }
    status = pd.DataFrame(status_masks).idxmax(axis=1).str.strip()
    result = to_pandas(query(spark, data_dir), "line_id").set_index("line_id")
    assert result.status.to_dict() == status.to_dict()
    expected = raw_values.assign(**numeric_values)[layout.kept][status == "ok"]
    pd.testing.assert_frame_equal(
        result[layout.kept][status == "ok"],
        expected,
        check_dtype=False,
        check_names=False,
    )
    assert result[layout.kept][status != "ok"].isna().all(axis=None)


def test_inferred_schema_matches_stdlib_parser(spark, data_dir):
    result = to_pandas(ingestion.infer_csv_schema(spark, data_dir), "position")
    for source, schema in result.groupby("source"):
        columns, records = read_csv_records(data_dir, source)
        raw_values = records[~records.too_long][columns]
        numeric_values = raw_values.apply(pd.to_numeric, errors="coerce")
        n_text = (numeric_values.isna() & raw_values.notna()).sum()
        expected_types = [
            (
                "string"
                if n_text[name]
                else "bigint" if numeric_values[name].dtype == int else "double"
            )
            for name in columns
        ]
        assert (
            list(schema.column_name) == columns
            and list(schema.inferred_type) == expected_types
        )
        assert list(schema.n_missing) == list(raw_values.isna().sum()) and list(
            schema.n_text
        ) == list(n_text)


def test_records_with_inferred_schema_match_stdlib_parser(spark, small_dir):
    columns, records = read_csv_records(small_dir, "home_csv")
    raw_values = records[~records.too_long][columns]
    scanned_df = ingestion.csv_scan(spark, small_dir)
    statuses = dict(scanned_df.select("line_id", "status").collect())
    assert statuses == records.too_long.map({True: "malformed", False: "ok"}).to_dict()
    result = to_pandas(
        scanned_df.where("status = 'ok'").drop("status"), "line_id"
    ).set_index("line_id")
    numeric_values = raw_values[result.select_dtypes("number").columns].apply(
        pd.to_numeric
    )
    pd.testing.assert_frame_equal(
        result, raw_values.assign(**numeric_values), check_names=False
    )
