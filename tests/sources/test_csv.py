"""Tests for CSV reading and writing. All file contents, including corrupt ones, are synthetic."""

import csv
import gzip
import io
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import DecimalType, IntegerType, StringType

from tests.helpers import (
    make_column_df,
    read_export,
    make_failing_df,
    rows,
    table,
    values,
    write_lines,
)
from threshery.runtime import files
from threshery.sources import csv_exports, csv_lines, csv_records
from threshery.sources.csv_records import PLAIN_DIALECT, Dialect, field
from threshery.sources.datasets import build_schema
from threshery.sources.tables import read_table

TEXTS = st.text(" \t,\"\\#'aé\U0001f33e")


def make_lines_df(spark, lines):
    df = make_column_df(spark, lines, "string")
    return df.selectExpr("id AS line_id", "'a.csv' AS file_name", "x AS line")


def to_csv_line(fields, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def test_lines_are_numbered_in_order_across_input_splits(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "1000")
    lines = [f"line {number}" for number in range(1, 1001)]
    write_lines(tmp_path / "b.csv", lines[3:])
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress("\r\n".join(lines[:3]).encode()))
    result_df = csv_lines.read_lines(spark, str(tmp_path))
    assert sorted(rows(result_df.select("line_id", "line"))) == list(
        enumerate(lines, start=1)
    )


def test_special_characters_in_file_names_are_preserved(spark, tmp_path):
    folder = tmp_path / "x y"
    names = ["a b.csv", "a%41.csv", "a+.csv", "a1.csv", "a[1].csv", "é.csv"]
    for name in names:
        write_lines(folder / name, [name])
    expected = [(line_id, name, name) for line_id, name in enumerate(names, start=1)]
    assert sorted(rows(csv_lines.read_lines(spark, str(folder)))) == expected
    assert values(csv_lines.read_lines(spark, str(folder / "a1.csv")), "file_name") == [
        "a1.csv"
    ]


def test_data_files_that_spark_would_skip_are_rejected(spark, tmp_path):
    for name in ("a.csv", "_late.csv", "_SUCCESS"):
        write_lines(tmp_path / name, ["name"])
    with pytest.raises(ValueError, match=r"cannot read \['_late.csv'\]"):
        csv_lines.read_lines(spark, str(tmp_path))


def test_skipped_and_record_lines_add_up_to_total(spark):
    records = [
        (5, "a", "h"),
        (6, "a", " \t"),
        (7, "a", "h"),
        (1, "b", ""),
        (2, "b", "x"),
    ]
    lines_df = table(spark, records, "line_id bigint, file_name string, line string")
    result_df = csv_lines.filter_record_lines(
        lines_df, csv_lines.get_file_headers(lines_df)
    )
    assert sorted(values(result_df, "line_id")) == [2, 7]
    assert rows(csv_lines.count_lines(lines_df)) == [(5, 3)]


@given(
    st.lists(st.lists(TEXTS, min_size=1, max_size=5), min_size=30),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_fields_round_trip_from_python_csv_writer(spark, records, quoting):
    lines_df = make_lines_df(
        spark, [to_csv_line(fields, quoting) for fields in records]
    )
    parsed_df = csv_records.split_records(lines_df, 3, Dialect(missing=("",)))
    actual = rows(parsed_df.select("is_complete", "is_readable", *map(field, range(3))))
    assert actual == [
        (
            len(fields) == 3,
            len(fields) <= 3,
            *[text or None for text in [*fields, "", ""][:3]],
        )
        for fields in records
    ]


def test_validation_reports_first_error_per_line(spark):
    expected = {
        "abc, 1 ,9.94": None,
        'NA,"",': None,
        "a,1": ("field_count", None),
        "abcd,x,1,": ("field_count", None),
        "," * 30_000: ("field_count", None),
        '"a,1,2': ("field_count", None),
        'a",1,2': ("field_count", None),
        "abcd,1.0,x": ("bad_number", "n"),
        "abcd,1,9.95": ("bad_number", "amount"),
        "abc ,1,1": ("text_too_long", "name"),
    }
    schema = build_schema(
        {"name": StringType(), "n": IntegerType(), "amount": DecimalType(2, 1)}
    )
    validated_df = csv_records.validate_records(
        make_lines_df(spark, expected), schema, PLAIN_DIALECT, {"name": 3}
    )
    assert values(validated_df, "fault") == list(expected.values())


def test_schema_is_inferred_from_all_rows(spark, tmp_path):
    typical_lines = ["1,1,true, a ,N/A,1"] * 500
    write_lines(
        tmp_path / "a.csv",
        ["int,real,flag,text,none,Odd (%.)", *typical_lines, "2,.5,,,,x", "3"],
    )
    result_df = csv_records.scan_csv(spark, str(tmp_path))
    assert result_df.dtypes == [
        ("int", "bigint"),
        ("real", "double"),
        ("flag", "boolean"),
        ("text", "string"),
        ("none", "double"),
        ("Odd (%.)", "string"),
    ]
    assert set(rows(result_df)) == {
        (1, 1, True, " a ", None, "1"),
        (2, 0.5, None, None, None, "x"),
        (3, *[None] * 5),
    }


def test_trimmed_scan_strips_whitespace_and_reads_numbers_as_doubles(spark, tmp_path):
    write_lines(
        tmp_path / "a.csv", ["\N{BYTE ORDER MARK}name,n", '" a\t",\t1', "null, NA "]
    )
    result_df = csv_records.scan_csv_trimmed(spark, str(tmp_path))
    assert result_df.dtypes == [("name", "string"), ("n", "double")]
    assert rows(result_df) == [("a", 1), ("null", None)]


def test_scan_fails_on_extra_fields(spark, tmp_path):
    write_lines(tmp_path / "a.csv", ["name", "a,b"])
    with pytest.raises(
        Exception, match="Too many fields or an open quote in .*a.csv: a,b"
    ):
        csv_records.scan_csv(
            spark, str(tmp_path), build_schema({"name": StringType()})
        ).collect()


def test_scan_quarantines_malformed_lines_when_configured(spark, tmp_path):
    source = tmp_path / "a.csv"
    quarantine = str(tmp_path / "quarantine")
    write_lines(source, ["file_name", "a,b", "c"])
    assert rows(csv_records.scan_csv(spark, str(source), quarantine=quarantine)) == [
        ("c",)
    ]
    assert values(read_table(spark, quarantine), "line") == ["a,b"]


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    write_lines(tmp_path / "a.csv", ["item,sodium,sugars", "Tea,1,2"])
    write_lines(tmp_path / "b.csv", ["sugars,item,fiber", "3,Pie,4", "5"])
    result_df = csv_records.scan_csv(spark, str(tmp_path))
    assert result_df.columns == ["item", "sodium", "sugars", "fiber"]
    assert set(rows(result_df)) == {
        ("Tea", 1, 2, None),
        ("Pie", None, 3, 4),
        (None, None, 5, None),
    }
    with pytest.raises(ValueError, match=r"b.csv lacks \['sodium'\]"):
        csv_records.scan_csv(
            spark, str(tmp_path), build_schema({"sodium": IntegerType()})
        )


def test_multiline_records_are_parsed_across_input_splits(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "500")
    rng = random.Random(0)
    tokens = ["a", ",", '"', "\n", "\r\n", "\n\n", "\nn,x,y\n", " "]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(400)]
    records = [(n, *texts[2 * n : 2 * n + 2]) for n in range(200)]
    with (tmp_path / "a.csv").open("w", newline="") as file:
        csv.writer(file).writerows([("n", "x", "y"), *records])
        file.write('200,12" pizza,z')
    result_df = csv_records.scan_csv(spark, str(tmp_path))
    assert sorted(rows(result_df)) == [*records, (200, '12" pizza', "z")]


def test_unterminated_quote_quarantines_rest_of_file(spark, tmp_path):
    source = tmp_path / "source"
    quarantine = str(tmp_path / "quarantine")
    write_lines(
        source / "a.csv", ["item,n", '"two', 'lines",1', '"open,2', "looks whole,3"]
    )
    write_lines(source / "b.csv", ["item,n", "next file,4"])
    result_df = csv_records.scan_csv(spark, str(source), quarantine=quarantine)
    assert set(rows(result_df)) == {("two\nlines", 1), ("next file", 4)}
    assert sorted(rows(read_table(spark, quarantine))) == [
        (4, "a.csv", '"open,2', "open_quote"),
        (5, "a.csv", "looks whole,3", "open_quote"),
    ]


@pytest.mark.parametrize("with_other_files", [False, True])
def test_failed_write_leaves_last_complete_export_intact(
    spark, tmp_path, monkeypatch, with_other_files
):
    def read_exported_ids():
        return sorted(
            values(spark.read.csv(path, header=True, pathGlobFilter="part-*"), "id")
        )

    path = str(tmp_path / "export")
    unrelated_file = tmp_path / "export" / "notes.csv"
    if with_other_files:
        write_lines(unrelated_file, ["mine"])
    csv_exports.write_csv(spark.range(5), path)
    csv_exports.write_csv(spark.range(7, 9), path)
    assert read_exported_ids() == ["7", "8"]
    superseded_df = spark.read.csv(
        csv_exports.list_superseded_exports(spark, path), header=True
    )
    assert superseded_df.count() == 5

    with pytest.raises(Exception, match="stopped"):
        csv_exports.write_csv(make_failing_df(spark.range(3)), path)
    assert read_exported_ids() == ["7", "8"]

    def interrupt_before_publish(spark, source, target, move=files.move):
        if "-staged" in source:
            raise KeyboardInterrupt
        move(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "move", interrupt_before_publish)
        csv_exports.write_csv(spark.range(3), path)
    assert read_exported_ids() == ["7", "8"]
    assert unrelated_file.exists() == with_other_files


def test_export_round_trips_special_characters_and_nulls(spark, tmp_path):
    texts = [
        " padded ",
        'a "b", c',
        '"',
        "back\\slash",
        "two\nlines",
        "a\r\nb",
        "#1",
        "",
        None,
    ]
    df = make_column_df(spark, texts, "string")
    csv_exports.write_csv(df, str(tmp_path), null="")
    result_df = csv_exports.read_export(spark, str(tmp_path), df.schema)
    assert values(result_df.orderBy("file_name", "row_counter"), "x") == texts


def test_export_preserves_order_across_files_and_replaces_previous(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_exports, "ROWS_PER_FILE", 7)
    csv_exports.write_csv(spark.range(999, 1000), str(tmp_path))
    sorted_df = spark.range(100).selectExpr("nullif(99 - id, 0) AS n").orderBy("n")
    csv_exports.write_csv(sorted_df, str(tmp_path))
    assert read_export(tmp_path) == (
        ["n"],
        [["NA"], *[[str(n)] for n in range(1, 100)]],
    )


def test_read_export_rejects_header_that_does_not_match_schema(spark, tmp_path):
    write_lines(tmp_path / "a.csv", ["b,a", "1,2"])
    schema = build_schema(dict.fromkeys("ab", IntegerType()))
    with pytest.raises(Exception, match="header does not conform"):
        csv_exports.read_export(spark, str(tmp_path), schema).collect()
