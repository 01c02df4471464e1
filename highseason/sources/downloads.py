"""Parse downloaded files into cells, handling each file's encoding and column order separately."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_size,
    coalesce,
    expr,
    isnull,
    lit,
    size,
    split,
    struct,
    transform,
    when,
)

from highseason.functions import cells, delimited
from highseason.functions.columns import first_match, recode
from highseason.sources.layouts import EXPORT_TABLES, HEADERS
from highseason.sources.lines import FILE, read_numbered_lines
from highseason.sources.outputs import Draft

EXPORT_COLUMNS = (
    "region_label",
    "province_label",
    "data_type",
    "metric",
    "residence",
    "periodo",
    "total",
)
REJECT_COLUMNS = ("file_id", "file_name", "line_no", "reason", "text")


def get_latest_file_ids(files: DataFrame) -> DataFrame:
    """Return the `file_id` of the latest download for each file name, without shuffling file content."""
    latest_file_id = F.max(struct("landed_at", "file_id"))["file_id"]
    return (
        files.groupBy("file_name")
        .agg(latest_file_id.alias("file_id"))
        .select("file_id")
    )


def with_header(files: DataFrame) -> DataFrame:
    """Add a `header` column with the normalised column names parsed from `first_line`."""
    column_names = transform(delimited.split_cells(F.col("first_line")), cells.squeeze)
    return files.withColumn("header", coalesce(column_names, array()))


def validate_lines(files: DataFrame, file_ids: DataFrame | None = None) -> DataFrame:
    """Return every line with its `cells`, its file's `header` and the count of `missing` required columns.

    For rejected lines, `text` holds the line and `reason` is 'misplaced_file', 'empty_file' or
    'missing_columns' on a file's first line, or 'too_many_cells' on a data line.
    """
    reject_rules = {
        "misplaced_file": "is_first AND survey IS NULL",
        "empty_file": "line IS NULL",
        "missing_columns": "is_first AND missing > 0",
        "too_many_cells": "missing = 0 AND size(cells) > width",
    }
    return (
        read_numbered_lines(files, _with_layout, file_ids)
        .withColumns(
            {
                "cells": delimited.split_cells(F.col("line")),
                "is_first": expr("coalesce(line_no, 1) = 1"),
            }
        )
        .withColumn(
            "reason",
            first_match({reason: expr(rule) for reason, rule in reject_rules.items()}),
        )
        .withColumn("text", expr("if(reason IS NULL, NULL, line)"))
    )


def read_lines(files: DataFrame, file_ids: DataFrame | None = None) -> DataFrame:
    """Return one row per data line with its cells as strings, plus one row per unreadable file."""
    export_exprs = (
        f"nullif(get(cells, place.{name} - 1), '') AS {name}" for name in EXPORT_COLUMNS
    )
    lines = validate_lines(files, file_ids).filter("is_first = (missing > 0)")
    return lines.selectExpr(*FILE, "line_no", "reason", "text", *export_exprs)


def filter_by_surveys(files: DataFrame, surveys: Collection[str]) -> DataFrame:
    """Keep the files of the given surveys, plus misplaced files, which may belong to any survey."""
    return files.filter(F.col("survey").isin(*surveys) | isnull("survey"))


def select_export_rows(lines: DataFrame, survey: str) -> DataFrame:
    """Return the valid lines of one survey with the columns of its export table."""
    is_valid = F.col("reason").isNull() & (F.col("survey") == survey)
    return lines.filter(is_valid).select("file_name", "territory", *HEADERS[survey])


def select_rejects(lines: DataFrame) -> DataFrame:
    """Return the rejected files and lines with their rejection reasons."""
    return lines.filter("reason IS NOT NULL").select(*REJECT_COLUMNS)


def write_exports(
    draft: Draft, files: DataFrame, surveys: Collection[str] = tuple(HEADERS)
) -> dict[str, DataFrame]:
    """Parse the surveys' latest files once, write their export tables and `rejects`, and return the exports."""
    lines = read_lines(filter_by_surveys(files, surveys), get_latest_file_ids(files))
    target_table = when(isnull("reason"), recode("survey", EXPORT_TABLES)).otherwise(
        "rejects"
    )
    tables = {
        EXPORT_TABLES[survey]: ("file_id", "line_no", "territory", *HEADERS[survey])
        for survey in surveys
    }
    draft.write_apart(lines, target_table, {**tables, "rejects": REJECT_COLUMNS})
    return {survey: draft.read(EXPORT_TABLES[survey]) for survey in surveys}


def _with_layout(files: DataFrame) -> DataFrame:
    """Add the `header`, its `width`, each export column's position (`place`) and the `missing` column count."""
    required = split(
        recode(
            "survey",
            {survey: ";".join(names.values()) for survey, names in HEADERS.items()},
        ),
        ";",
    )
    positions = [
        array_position("header", _source_column_name(col)).cast("int").alias(col)
        for col in EXPORT_COLUMNS
    ]
    missing = coalesce(
        array_size(array_except(required, "header")), lit(len(EXPORT_COLUMNS))
    )
    return with_header(files).withColumns(
        {"width": size("header"), "place": struct(*positions), "missing": missing}
    )


def _source_column_name(column: str) -> Column:
    """Return an export column's header name for the row's survey, or null if the survey has no such column."""
    return recode(
        "survey",
        {survey: names[column] for survey, names in HEADERS.items() if column in names},
    )
