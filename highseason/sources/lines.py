"""Read downloads as numbered lines, from plain files or from a binary column in a table.

Spark's CSV reader applies one encoding and one header to all files, so it would need a scan per
variant. Instead, each file's header is parsed once and the result is attached to all of its lines.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    decode,
    expr,
    first,
    get,
    inline,
    length,
    min_by,
    posexplode_outer,
    regexp_replace,
    row_number,
)

from highseason.functions import delimited
from highseason.sources.storage import escape_glob

FILE = ("file_id", "file_name", "territory", "survey")
HeaderParser = Callable[[DataFrame], DataFrame]

_LINES_PER_BLOCK = 10_000
# Maximum number of tasks that process the blocks of a single download stored in a table.
_SALT_BUCKETS = 16


def read_numbered_lines(
    files: DataFrame, describe: HeaderParser, wanted: DataFrame | None = None
) -> DataFrame:
    """Return each non-empty `line` with its `line_no`. A file with no such lines yields one row with both null.

    Args:
        describe: Adds columns derived from a file's `first_line`, which are propagated to all of its lines.
        wanted: The `file_id` values of the files to read. Defaults to all files.
    """
    read_fn = (
        _read_lines_from_files if "path" in files.columns else _read_lines_from_table
    )
    return read_fn(files, describe, wanted)


def profile_encoding(files: DataFrame) -> DataFrame:
    """Return each file's `length`, UTF-8 validity (`is_utf8`), BOM flag (`is_marked`) and non-ASCII counts.

    `wide_bytes` counts the non-ASCII bytes, and `wide_chars` the characters they decode to as UTF-8.
    """
    non_ascii = regexp_replace(decode("content", "ISO-8859-1"), r"\p{ASCII}+", "")
    metrics = {
        "is_utf8": delimited.is_utf8(col("content")),
        "wide_bytes": length(non_ascii).cast("long"),
        "wide_chars": length(regexp_replace(non_ascii, r"[\x80-\xBF]+", "")).cast(
            "long"
        ),
    }
    if "path" not in files.columns:
        file_stats = {
            "length": length("content").cast("long"),
            "is_marked": delimited.has_utf8_bom(col("content")),
        }
        return files.withColumns(metrics | file_stats)

    totals = (
        _read_raw_lines(files)
        .withColumns(metrics)
        .groupBy("file_id")
        .agg(
            bool_and("is_utf8"),
            F.sum("wide_bytes"),
            F.sum("wide_chars"),
            F.sum(length("content") + 1),
        )
        .toDF("file_id", *metrics, "in_lines")
    )
    # Hadoop strips the three-byte BOM, so infer it from the gap between the file length and the bytes read.
    bom = expr("int(length - in_lines >= 2)")
    adjusted = {
        "wide_bytes": col("wide_bytes") + 3 * bom,
        "wide_chars": col("wide_chars") + bom,
    }
    return (
        files.join(totals, "file_id", "left")
        .fillna(0)
        .fillna(True)
        .withColumns(adjusted | {"is_marked": bom == 1})
    )


def _read_lines_from_files(
    files: DataFrame, describe: HeaderParser, wanted: DataFrame | None
) -> DataFrame:
    """Read numbered lines from plain files without loading a whole file into one row.

    An initial scan detects each file's encoding and header and counts the lines in each input split.
    """
    files = (files if wanted is None else files.join(wanted, "file_id", "semi")).select(
        *FILE, "path"
    )
    strip_cr_expr = "if(endswith(content, X'0D'), substring(content, 1, length(content) - 1), content)"
    raw_lines = (
        _read_raw_lines(files)
        .withColumn("content", expr(strip_cr_expr))
        .filter("length(content) > 0")
    )

    running_window = Window.partitionBy("file_id").orderBy("split")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    splits = raw_lines.groupBy("file_id", "split").agg(
        (F.sum(count("*")).over(running_window) - count("*")).alias("lines_before"),
        bool_and(bool_and(delimited.is_utf8(col("content"))))
        .over(file_window)
        .alias("is_utf8"),
        first(min_by("content", "serial")).over(file_window).alias("first_line"),
    )
    first_line = delimited.decode_as(col("first_line"), col("is_utf8"))
    split_metadata = describe(
        files.join(splits, "file_id", "left").withColumn("first_line", first_line)
    )

    split_line_no = row_number().over(
        Window.partitionBy("file_id", "split").orderBy("serial")
    )
    return (
        split_metadata.join(
            raw_lines.withColumn("in_split", split_line_no),
            ["file_id", "split"],
            "left",
        )
        .withColumn("line_no", expr("lines_before + in_split"))
        .withColumn("line", delimited.decode_as(col("content"), col("is_utf8")))
    )


def _read_raw_lines(files: DataFrame) -> DataFrame:
    """Read plain files as binary lines using the splittable text reader. Hadoop strips any byte order mark.

    Only the paths are collected to the driver, where Spark keeps a file listing for every scan anyway.
    """
    paths = [escape_glob(row.path) for row in files.select("path").collect()]
    return (
        files.sparkSession.read.schema("value string")
        .text(paths, lineSep="\n")
        .selectExpr(
            "xxhash64(_metadata.file_path) AS file_id",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS serial",
            "binary(value) AS content",
        )
    )


def _read_lines_from_table(
    files: DataFrame, describe: HeaderParser, wanted: DataFrame | None
) -> DataFrame:
    """Read numbered lines from the binary `content` column.

    Each value holds a whole file, so its lines are split into blocks and salted to spread them across
    tasks. The join with `wanted` reuses that shuffle.
    """
    file_lines = files.select(
        *FILE, delimited.split_lines(delimited.decode(col("content"))).alias("lines")
    )
    offsets = f"sequence(0, greatest(size(lines) - 1, 0), {_LINES_PER_BLOCK})"
    blocks = f"transform({offsets}, start -> struct(start, slice(lines, start + 1, {_LINES_PER_BLOCK}) AS block))"
    salted_blocks = (
        describe(file_lines.withColumn("first_line", get("lines", 0)))
        .select("*", inline(expr(blocks)))
        .withColumn("lane", expr(f"start div {_LINES_PER_BLOCK} % {_SALT_BUCKETS}"))
        .drop("lines")
        .repartition("file_id", "lane")
    )
    if wanted is not None:
        salted_ids = wanted.selectExpr(
            "file_id", f"explode(sequence(0L, {_SALT_BUCKETS - 1})) AS lane"
        )
        salted_blocks = salted_blocks.join(salted_ids.distinct(), ["file_id", "lane"])
    lines = salted_blocks.select("*", posexplode_outer("block").alias("offset", "line"))
    return lines.withColumn("line_no", expr("start + offset + 1L"))
