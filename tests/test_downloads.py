"""Tests for reading downloaded files. All file contents, including the malformed ones, are synthetic."""

import csv
import os
import re
from datetime import UTC, date, datetime
from itertools import product, zip_longest

import pytest
from pyspark.sql.functions import col

from highseason import Output
from highseason.functions.delimited import split_cells
from highseason.plans import intake
from highseason.session import configured
from highseason.sources.downloads import get_latest_file_ids, read_lines
from highseason.sources.layouts import HEADERS
from highseason.sources.tables import read_table
from highseason.streaming.downloads import stream_international_files
from tests.support import collect_by_key, get_executed_plan, query, write_tables

HEADER = "Comunidades  autónomas;Tipo de dato;Periodo;Total\n"
TEXT = HEADER + "03 Ávila;Dato base;2026M07;1.234\n"


def make_download_rows(*contents: bytes) -> list[tuple]:
    landed_at = datetime(2026, 9, 1, tzinfo=UTC)
    return [
        (file_id, f"{file_id}.csv", "Norte", "arrivals", landed_at, content)
        for file_id, content in enumerate(contents)
    ]


def test_split_cells_matches_csv_module(spark):
    lines = [
        "".join(parts)
        for size in range(1, 7)
        for parts in product(['"', ";", "a"], repeat=size)
    ]
    well_formed = {}
    for line in lines:
        try:
            well_formed[line] = next(csv.reader([line], delimiter=";", strict=True))
        except csv.Error:
            continue
    expected = well_formed | {
        'a;"cut; off': ["a", "cut; off"],
        '"' + 'a""' * 50_000 + '"': ['a"' * 50_000],
    }
    lines_df = spark.createDataFrame([(line,) for line in expected], "line string")
    assert dict(lines_df.select("line", split_cells(col("line"))).collect()) == expected


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_read_lines_matches_python_reference(request, spark, data):
    folder = request.getfixturevalue(data)
    expected = {}
    for file in query(folder, "SELECT file_id, survey, content FROM export_files"):
        try:
            text = file["content"].decode("utf-8-sig")
        except UnicodeDecodeError:
            text = file["content"].decode("latin-1")
        header, *lines = [
            next(csv.reader([line], delimiter=";"))
            for line in re.split("\r?\n", text)
            if line
        ] or [[]]
        header, required_headers = [" ".join(name.split()) for name in header], HEADERS[
            file["survey"]
        ]
        for line_no, cells in enumerate(lines, start=2):
            if set(required_headers.values()) <= set(header) and len(cells) <= len(
                header
            ):
                record = dict(reversed([*zip_longest(header, cells)]))
                expected[file["file_id"], line_no] = {
                    column: record[name] or None
                    for column, name in required_headers.items()
                }

    valid_df = read_lines(read_table(spark, folder, "export_files")).filter(
        "reason IS NULL"
    )
    assert {
        key: {column: row[column] for column in HEADERS[row.survey]}
        for key, row in collect_by_key(valid_df, "file_id", "line_no").items()
    } == expected


def test_supported_encodings_produce_identical_rows(spark, tmp_path):
    variants = [
        TEXT.encode(),
        TEXT.encode("utf-8-sig"),
        TEXT.encode("latin-1"),
        TEXT.replace("\n", "\r\n").encode(),
    ]
    source = write_tables(tmp_path, export_files=make_download_rows(*variants))
    rows = (
        intake.read_export_files(spark, source)
        .select("region_label", "period_start", "value")
        .collect()
    )
    assert rows == [("03 Ávila", date(2026, 7, 1), 1234)] * 4

    encodings = collect_by_key(intake.detect_file_encodings(spark, source), "file_id")
    assert [encodings[file_id][1:3] for file_id in range(3)] == [
        ("UTF-8", False),
        ("UTF-8", True),
        ("ISO-8859-1", False),
    ]
    assert {encodings[file_id][4:] for file_id in range(3)} == {(len(TEXT), 2)}


def test_invalid_utf8_byte_at_end_of_large_file_triggers_latin1_fallback(
    spark, tmp_path
):
    content = (TEXT + "x" * 2_000_000).encode("utf-8-sig") + b"\xff"
    (row,) = intake.detect_file_encodings(
        spark, write_tables(tmp_path, export_files=make_download_rows(content))
    ).collect()
    assert (row.encoding, row.has_bom, row.char_count) == (
        "ISO-8859-1",
        False,
        len(content),
    )


def test_line_numbers_are_preserved_in_large_file(spark, tmp_path):
    text = HEADER + "".join(
        f"Alta;Dato base;2026M07;{line_no}\n\n" for line_no in range(2, 30_002)
    )
    df = intake.read_export_files(
        spark, write_tables(tmp_path, export_files=make_download_rows(text.encode()))
    )
    assert (
        df.selectExpr(
            "count(*)", "count(DISTINCT line_no)", "count_if(line_no = value)"
        ).first()
        == (30_000,) * 3
    )


def test_invalid_files_and_lines_are_written_to_rejects_table(spark, tmp_path, output):
    files = make_download_rows(
        b"", b"<html>\nError\n</html>", (TEXT + "a;b;c;d;e\nnota\n").encode()
    )
    report = collect_by_key(
        intake.validate_export_files(
            spark, write_tables(tmp_path, export_files=files), output
        ),
        "file_id",
    )
    assert report[2][1:] == (
        ["Comunidades autónomas", "Tipo de dato", "period", "value"],
        0,
        True,
        3,
        1,
        1,
        True,
    )
    assert sorted(Output(spark, output).current().read("rejects").collect()) == [
        (0, "0.csv", None, "empty_file", None),
        (1, "1.csv", 1, "missing_columns", "<html>"),
        (2, "2.csv", 3, "too_many_cells", "a;b;c;d;e"),
    ]


def test_reads_downloads_from_landing_folder(spark, tmp_path, output):
    source = write_tables(tmp_path / "input", region_labels=[("El Norte", "Ávila", 3)])

    def write_download(day: int, content: bytes) -> None:
        path = (
            tmp_path
            / "input"
            / "downloads"
            / "El Norte"
            / "arrivals"
            / f"day {day}"
            / "llegadas.csv"
        )
        path.parent.mkdir(parents=True)
        path.write_bytes(content)
        os.utime(path, (day * 86_400,) * 2)

    write_download(200, TEXT.encode("latin-1"))
    assert [
        row.tourists
        for row in stream_international_files(spark, source, output).collect()
    ] == [1234]
    write_download(300, TEXT.replace("1.234", "5").encode())
    write_download(100, TEXT.replace("1.234", "9").encode())
    assert [
        row.tourists
        for row in stream_international_files(spark, source, output).collect()
    ] == [5]
    assert sorted(
        row.value for row in intake.read_export_files(spark, source).collect()
    ) == [5, 9, 1234]


def write_landing_folder(folder, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (path := folder / "downloads" / name).parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return write_tables(folder)


def test_landing_file_splits_have_consistent_encoding_and_contiguous_line_numbers(
    spark, tmp_path
):
    text = (
        "\r\n" * 9000
        + HEADER
        + "".join(f"Ã¡;Dato base;2026M07;{line_no}\r\n\n" for line_no in range(2, 3002))
    )
    files = {
        "Norte/arrivals/a [1].csv": text.encode("utf-8-sig"),
        "El Sur/arrivals/b%20.csv": text.encode("latin-1"),
    }
    limits = {
        "spark.sql.files.maxPartitionBytes": "10k",
        "spark.sql.sources.binaryFile.maxLength": "1000",
    }
    with configured(spark, limits):
        lines = read_lines(
            read_table(spark, write_landing_folder(tmp_path, files), "export_files")
        ).collect()
    assert {(row.reason, row.region_label) for row in lines} == {(None, "Ã¡")}
    expected = [
        (territory, line_no, str(line_no))
        for territory in ("El Sur", "Norte")
        for line_no in range(2, 3002)
    ]
    assert sorted((row.territory, row.line_no, row.total) for row in lines) == expected


def test_encoding_detection_matches_for_landing_files_and_binary_column(
    spark, tmp_path
):
    with_bom = TEXT.encode("utf-8-sig")
    contents = [
        b"",
        with_bom,
        with_bom[:3],
        with_bom[:-1],
        with_bom + b"\xff",
        TEXT.encode("latin-1"),
        "🏝\r\n\n".encode(),
    ]
    table_source = write_tables(
        tmp_path / "table", export_files=make_download_rows(*contents)
    )
    file_source = write_landing_folder(
        tmp_path / "plain",
        {f"{file_id}.csv": content for file_id, content in enumerate(contents)},
    )
    with configured(spark, {"spark.sql.sources.binaryFile.maxLength": "1"}):
        table_df, file_df = (
            intake.detect_file_encodings(spark, source).drop("file_id")
            for source in (table_source, file_source)
        )
        assert sorted(table_df.collect()) == sorted(file_df.collect())


def test_download_content_from_table_is_shuffled_once(spark, awkward_data):
    files_df = read_table(spark, awkward_data, "export_files")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(read_lines(files_df, get_latest_file_ids(files_df)))
    assert (
        plan[: re.search(r"FileScan parquet \[[^\]]*content", plan).start()].count(
            "Exchange"
        )
        == 1
    )


def test_export_with_unknown_layout_preserves_labels(spark, tmp_path):
    text = "Índice;Periodo; Grupo ;Total;Índice\n General ;2024T3;;101,5;otro\n"
    files = {"prices.csv": text.encode(), "no figures.csv": b"a;b\n1;2"}
    (row,) = intake.read_any_export(
        spark, write_landing_folder(tmp_path, files)
    ).collect()
    assert row[1:] == (
        2,
        [("Índice", "General"), ("Grupo", None)],
        "2024T3",
        date(2024, 7, 1),
        101.5,
    )


def test_invalid_rows_are_quarantined_unchanged(spark, tmp_path, output):
    invalid_rows = {
        "unknown_region": ("Norte", " ALTA ", None, "Viajero", None, "2024M13", "1"),
        "bad_period": ("Norte", "Alta", None, "Viajero", None, "2024M13", "1"),
        "unknown_metric": ("Norte", "Alta", None, None, None, "2024", "1"),
        "unknown_market": ("Norte", "Alta", None, "Viajero", " ", "2024", "1"),
        "missing_value": ("Norte", "05 Alta", None, "Viajero\t", None, "2024", " .. "),
    }
    valid_rows = [
        ("Norte", "Alta", province, "Viajero", None, "2024", "1")
        for province in (None, " ")
    ]
    source = write_tables(
        tmp_path,
        hotel_export=[*invalid_rows.values(), *valid_rows],
        region_labels=[("Norte", "Alta", 5)],
    )
    counts = collect_by_key(
        intake.quarantine_export_rows(spark, source, output), "outcome"
    )
    assert set(counts) == {*invalid_rows, "ok", "province"}
    quarantine_df = (
        Output(spark, output).current().read("quarantine").drop("survey", "data_type")
    )
    assert {
        row.outcome: (row[0], *row[2:]) for row in quarantine_df.collect()
    } == invalid_rows
