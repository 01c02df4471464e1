"""Decode semicolon-delimited files and split them into lines and cells."""

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    concat,
    is_valid_utf8,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    substring,
    transform,
    when,
)

# Matches a delimiter and the following cell. An unclosed quote in a truncated line extends to the end of the line.
_CELL_PATTERN = r';((?:"(?:[^"]++|"")*+"?)?[^;]*+)'
_QUOTED_CELL_PATTERN = r'^"((?:[^"]++|"")*+)"?'


def is_utf8(content: Column) -> Column:
    """Check whether the content is valid UTF-8. Spark's readers silently replace invalid bytes."""
    return is_valid_utf8(content.cast("string"))


def has_utf8_bom(content: Column) -> Column:
    """Check whether the content starts with a UTF-8 byte order mark (BOM)."""
    return substring(content, 1, len(codecs.BOM_UTF8)) == lit(codecs.BOM_UTF8)


def decode(content: Column) -> Column:
    """Decode file content as UTF-8, stripping any BOM. Fall back to Latin-1 if it is not valid UTF-8."""
    content_without_bom = substr(content, lit(len(codecs.BOM_UTF8) + 1))
    bom_case = when(
        has_utf8_bom(content) & is_utf8(content), content_without_bom.cast("string")
    )
    return bom_case.otherwise(decode_as(content, is_utf8(content)))


def decode_as(content: Column, as_utf8: Column) -> Column:
    return when(as_utf8, content.cast("string")).otherwise(
        F.decode(content, "ISO-8859-1")
    )


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF line endings and drop empty lines."""
    return array_remove(split(replace(text, lit("\r\n"), lit("\n")), "\n"), "")


def split_cells(line: Column) -> Column:
    """Split a line into unquoted cells. The slower regex path runs only on lines that contain a quote."""
    raw_cells = regexp_extract_all(concat(lit(";"), line), lit(_CELL_PATTERN))
    return when(line.contains('"'), transform(raw_cells, _unquote)).otherwise(
        split(line, ";")
    )


def _unquote(cell: Column) -> Column:
    unquoted = replace(
        regexp_replace(cell, _QUOTED_CELL_PATTERN, "$1"), lit('""'), lit('"')
    )
    return when(cell.startswith('"'), unquoted).otherwise(cell)
