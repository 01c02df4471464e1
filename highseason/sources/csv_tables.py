"""CSV export and import for reporting tools, configured for a lossless round trip."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from highseason.session import run_concurrently
from highseason.sources.outputs import Draft

# RFC 4180 quoting. By default, Spark escapes quotes with a backslash and trims whitespace on write.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(draft: Draft, tables: Mapping[str, DataFrame]) -> dict[str, str]:
    """Export each table as `csv/<name>`, and return the output paths keyed by table name."""
    paths = {name: draft.new_export(f"csv/{name}") for name in tables}
    run_concurrently(
        draft.spark,
        (partial(write_csv, df, paths[name]) for name, df in tables.items()),
    )
    return paths


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV with a header. Nulls are written as empty fields, and empty strings are quoted."""
    rows.write.csv(path, **_CSV_OPTIONS)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, line_end: str | None = "\n"
) -> DataFrame:
    """Read CSV with an explicit schema, failing on a header or type mismatch.

    If `line_end` is None, any line ending is accepted, but line endings inside quoted fields are normalized.
    """
    # Only strings can contain line breaks, so tables without string columns, like the facts, stay splittable.
    has_string_columns = any(isinstance(field.dataType, StringType) for field in schema)
    # With the default nullValue, Spark would also read quoted empty strings as null.
    options = _CSV_OPTIONS | {"lineSep": line_end, "nullValue": "\0"}
    return spark.read.csv(
        path,
        schema,
        multiLine=has_string_columns,
        enforceSchema=False,
        mode="FAILFAST",
        **options,
    )
