"""Tests for reading delimited files from disk and from a table of raw lines."""

from datetime import date

import pytest

from speedspan.plans import ingestion, reports
from speedspan.sources.delimited import (
    RELATION_FILE,
    parse_lines,
    read_files,
    read_lines,
)
from speedspan.sources.headers import read_with_file_header, read_relation
from speedspan.sources.schemas import SchemaError
from tests.builders import at, configured, make_file_lines, make_df, write_tables
from tests.comparison import assert_rows_equal

# Maps each synthetic line to its expected fields and whether its field count is wrong.
LINE_CASES = {
    "1;Segmen 1;Ruas A": ("1", "Segmen 1", "Ruas A", False),
    "02; Segmen 2 ;Ruas é": ("02", " Segmen 2 ", "Ruas é", False),
    '3;"Segmen;3";""': ("3", "Segmen;3", None, False),
    '"say ""3"";";"open;x"y': ('say "3";', '"open', 'x"y', False),
    "#4;back\\slash\\;": ("#4", "back\\slash\\", None, False),
    ";;": (None, None, None, False),
    "5;short": ("5", "short", None, True),
    "6;long;Ruas B" + ";" * 30_000: ("6", "long", "Ruas B", True),
}


def test_read_files_and_parse_lines_return_same_fields(spark, tmp_path):
    for name, line_ending in (("unix.csv", "\n"), ("windows.csv", "\r\n")):
        (tmp_path / name).write_text(
            line_ending.join([RELATION_FILE.header, "", *LINE_CASES, ""]),
            "utf-8",
            newline="",
        )
    expected = [
        (name, *fields)
        for name in ("unix.csv", "windows.csv")
        for fields in LINE_CASES.values()
    ]

    assert_rows_equal(
        read_files(spark, str(tmp_path), RELATION_FILE), [row[:-1] for row in expected]
    )
    parsed_df = parse_lines(read_lines(spark, str(tmp_path)), RELATION_FILE)
    assert_rows_equal(
        parsed_df.select("file_name", *RELATION_FILE.columns, "ragged"), expected
    )


def test_preserves_special_characters_and_line_boundaries(spark):
    # Synthetic test data.
    special_values = ["\uffff", "a\uffffb", "\ufeffa", "a\rb", "\0", "\t", "\u2028"]
    texts = [
        RELATION_FILE.header,
        *(f'{value};"{value}";x' for value in special_values),
    ]
    lines_df = make_df(
        spark, make_file_lines(texts), "line_no bigint, line_text string"
    )
    parsed_df = parse_lines(lines_df, RELATION_FILE).select(*RELATION_FILE.columns)
    assert_rows_equal(parsed_df, [(value, value, "x") for value in special_values])


def test_full_quoting_preserves_newlines_and_empty_strings(spark, tmp_path):
    (tmp_path / "relation.csv").write_text(
        f'{RELATION_FILE.header}\n;"";"two\nlines"\n'
    )
    result = read_files(spark, str(tmp_path), RELATION_FILE, full_quoting=True)
    assert_rows_equal(result, [("relation.csv", None, "", "two\nlines")])


def test_line_numbers_are_sequential_across_file_splits(spark, tmp_path):
    folder = tmp_path / "office 1"
    folder.mkdir()
    for name in ("a+b%.csv", "c.csv"):
        (folder / name).write_text(
            "".join(f"line {line_no}\n" for line_no in range(1, 301))
        )
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 500,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        lines_df = read_lines(spark, str(tmp_path))
        expected = [
            (name, line_no, f"line {line_no}")
            for name in ("a+b%.csv", "c.csv")
            for line_no in range(1, 301)
        ]
        assert_rows_equal(lines_df.drop("folder", "issued_on"), expected)
        assert lines_df.first().folder.endswith("/office 1")


def test_loaders_handle_two_million_trailing_separators(spark, tmp_path):
    def make_padded_lines(text: str, separator: str) -> list[dict]:
        texts = ["header", text + separator * 2_000_000]
        return make_file_lines(
            texts, folder="f", file_name="a", issued_on=date(2024, 3, 4)
        )

    data_dir = write_tables(
        tmp_path / "tables",
        relation_lines=make_padded_lines('1;"A;B";R', ";"),
        volume_lines=make_padded_lines("A;2024-03-04 08:00:00;car;12", ";"),
        report_lines=make_padded_lines("A,08:00,5.0", ","),
    )
    assert_rows_equal(
        ingestion.relation_file_load(spark, data_dir), [("a", "1", "A;B", "R")]
    )
    assert_rows_equal(
        ingestion.volume_file_load(spark, data_dir),
        [("a", 2, "A", at("08:00"), "car", 12, "field_count")],
    )
    assert_rows_equal(
        reports.report_csv_to_json(spark, data_dir), [("f", "a", "A", "08:00", 5.0)]
    )
    (tmp_path / "a.csv").write_text("header\n1;A;R" + ";" * 2_000_000)
    assert_rows_equal(
        read_files(spark, f"{tmp_path}/a.csv", RELATION_FILE),
        [("a.csv", "1", "A", "R")],
    )


@pytest.mark.parametrize("full_quoting", [False, True])
def test_resolves_relation_columns_from_each_file_header(spark, tmp_path, full_quoting):
    (tmp_path / "a.csv").write_text(
        '\ufeffNAMA RUAS;Note;No;"nama segmen"\r\nR;x;1;A\r\n', "utf-8", newline=""
    )
    (tmp_path / "b.csv").write_text("Nama Segmen;Nama Ruas\nB;S;extra\n")
    relation_df = read_relation(spark, str(tmp_path), full_quoting)
    assert_rows_equal(
        relation_df, [("a.csv", "1", "A", "R"), ("b.csv", None, "B", "S")]
    )
    raw_df = read_with_file_header(spark, str(tmp_path), RELATION_FILE)
    assert [row.asDict() for row in raw_df.collect()] == [
        {"NAMA RUAS": "R", "Note": "x", "No": "1", "nama segmen": "A"}
    ]


@pytest.mark.parametrize(
    "content",
    ["No;Nama Segment;Nama Ruas\n", "Nama Segmen;Nama Ruas;nama ruas\n", "1;A;R\n", ""],
)
def test_rejects_relation_file_with_invalid_header(spark, tmp_path, content):
    (tmp_path / "wrong.csv").write_text(content)
    with pytest.raises(
        SchemaError, match="Nama Segmen and Nama Ruas once each, but .*wrong.csv has"
    ):
        read_relation(spark, str(tmp_path / "wrong.csv"))


def test_unpivots_fields_using_each_file_header(spark, tmp_path):
    relation_lines = make_file_lines(
        ["nama ruas;Nama Segmen\r", "", '"R;1"\r'],
        file_name="a",
        issued_on=date(2024, 3, 4),
    )
    volume_lines = make_file_lines(
        ["x;;x", " 1;2;3;4"], file_name="a"
    ) + make_file_lines(["\r", "1"], file_name="headless")
    data_dir = write_tables(
        tmp_path, relation_lines=relation_lines, volume_lines=volume_lines
    )
    assert_rows_equal(
        ingestion.semicolon_files_by_header(spark, data_dir),
        [
            ("relation_lines", "a", 3, 1, "nama ruas", "R;1", True),
            ("relation_lines", "a", 3, 2, "Nama Segmen", None, True),
            ("volume_lines", "a", 2, 1, "x", " 1", False),
            ("volume_lines", "a", 2, 2, None, "2", False),
            ("volume_lines", "a", 2, 3, "x", "3", False),
        ],
    )
