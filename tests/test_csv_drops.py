"""Tests for lossless CSV round trips and malformed record counts. The malformed records are synthetic."""

from billmill.schema import LONG, TEXT, build_schema
from billmill.sources.csv_drops import create_csv_writer, read_csv_drops
from billmill.sources.inputs import read_input
from tests.support import assert_matches_sql, values

SCHEMA = build_schema(id=LONG, name=TEXT)


def test_round_trip_preserves_all_columns(spark, tmp_path, awkward_dir):
    create_csv_writer(read_input(spark, awkward_dir, "extract_lines")).save(
        f"{tmp_path}/inbox"
    )
    result = read_csv_drops(spark, f"{tmp_path}/inbox")
    assert result.malformed_count == 0
    assert_matches_sql(result.lines, awkward_dir, "FROM extract_lines")


def test_round_trip_preserves_special_characters_and_nulls(spark, tmp_path):
    texts = [
        None,
        "",
        '"',
        '""',
        '"""',
        '"a"',
        "\\",
        '\\"',
        "\\N",
        ",",
        "\n",
        "\r\n",
        " ",
        "#",
    ]
    texts += ["\x00", "null", "\ufeff"]
    create_csv_writer(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).save(
        f"{tmp_path}/inbox"
    )
    assert values(read_csv_drops(spark, f"{tmp_path}/inbox", SCHEMA).lines) == list(
        enumerate(texts)
    )


def test_skips_non_matching_files_and_counts_malformed_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id;name\n1;a\nx;b\n3;c;extra\n4\n5;\n")
    for name in ("~$a.csv", "a.csv.bak", "a.CSV"):
        (tmp_path / name).write_text("id;name\n9;z\n")
    result = read_csv_drops(spark, str(tmp_path), SCHEMA, sep=";")
    assert values(result.lines) == [(1, "a"), (5, None)]
    assert result.malformed_count == result.malformed.count() == 3


def test_reads_file_with_bom_and_crlf_line_endings(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes('\ufeffid,name\r\n1,a\r\n2,\r\n3,""\r\n'.encode())
    result = read_csv_drops(spark, str(tmp_path), SCHEMA)
    assert (values(result.lines), result.malformed_count) == (
        [(1, "a"), (2, None), (3, "")],
        0,
    )


def test_rejects_entire_file_on_header_mismatch(spark, tmp_path):
    (tmp_path / "right.csv").write_text("id,name\n1,2\n,3\n")
    (tmp_path / "swapped.csv").write_text("name,id\n3,4\n")
    result = read_csv_drops(spark, str(tmp_path), SCHEMA, required=["id"])
    assert (values(result.lines), result.malformed_count) == ([(1, "2")], 3)
    expected = [("right.csv", "bad_record"), *[("swapped.csv", "wrong_captions")] * 2]
    assert values(result.malformed, "file_name", "reason") == expected
