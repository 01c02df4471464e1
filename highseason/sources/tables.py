"""Read input tables in batch or streaming mode.

A source is a location or a list of locations, searched in order for each table. A location is

- a folder that holds tables as `<name>.parquet`, each a file or a folder of files,
- the output folder of a load, a merge, a stream of downloads or a report model, or one version of it, or
- a mapping from table names to DataFrames.

Instead of the `export_files` table, a folder may hold the raw downloads as
`downloads/<territory>/<survey>/<file name>`. The two manually maintained reference tables may be CSV files.
"""

from collections.abc import Mapping
from functools import cache
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    isnull,
    regexp_extract,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from highseason.sources.csv_tables import read_csv
from highseason.sources.layouts import EXPORT_TABLES
from highseason.sources.outputs import Output, Version
from highseason.sources.schemas import INPUT_SCHEMAS
from highseason.sources.storage import Folder, escape_glob

Location = str | Version | Mapping[str, DataFrame]
Source = Location | list[Location]
_Reader = DataFrameReader | DataStreamReader

DOWNLOADS = "downloads"
# Primary keys of the reference tables, which may be CSV files.
_REFERENCE_TABLE_KEYS = {
    "regions": ["region_key"],
    "region_labels": ["territory", "raw_label"],
}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# Published tables that can serve as each input table. If a folder has several, the most recently written is used.
_PUBLISHED_TABLE_ALIASES = {
    "stored_hotel": (
        "hotel_with_releases",
        "hotel_from_files",
        "live_hotel",
        "fact_hotel",
    ),
    "stored_international": (
        "international_from_files",
        "live_international",
        "fact_international",
    ),
    "regions": ("dim_region",),
}


class Tables:
    """Reader for the tables of a source. All tables in an output folder are read from the same version.

    `excluded_tables` optionally maps an output folder's URI to a table to ignore in that folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        excluded_tables: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self._passing_over = excluded_tables or {}
        self._places = source if isinstance(source, list) else [source]
        self._version_of = cache(lambda path: Output(spark, path).current())

    def read(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return self._open(name, self.spark.read)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read an input table as a stream of its existing and newly added files."""
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        return self._open(
            name,
            (
                reader.option("maxFilesPerTrigger", files_per_batch)
                if files_per_batch
                else reader
            ),
        )

    def fingerprint(self, name: str) -> str:
        """Return a fingerprint for detecting changes to a table.

        File-based tables only need their file names, sizes and modification times hashed. DataFrames have
        no such metadata, so their rows are hashed.
        """
        df = self.read(name)
        if not any(
            isinstance(location, Mapping) and name in location
            for location in self._places
        ):
            paths = [escape_glob(unquote(uri)) for uri in df.inputFiles()]
            df = (
                self.spark.read.schema(_BINARY_FILE_SCHEMA)
                .load(paths, "binaryFile")
                .drop("content")
            )
        return compute_checksum(df)

    def _open(self, name: str, reader: _Reader) -> DataFrame:
        for location in self._places:
            if isinstance(location, Mapping):
                df = location.get(name)
            elif isinstance(location, Version):
                df = _read_published_table(location, name, self._passing_over)
            else:
                df = self._in_folder(Folder(self.spark, location), name, reader)
            if df is not None:
                return df
        raise FileNotFoundError(
            f"there is no table {name} in {', '.join(map(str, self._places))}"
        )

    def _in_folder(
        self, folder: Folder, name: str, reader: _Reader
    ) -> DataFrame | None:
        schema = INPUT_SCHEMAS[name]
        file_name = f"{name}.parquet"
        if name == "export_files" and folder.has_folder(DOWNLOADS):
            return _load_landed_files(reader, folder / DOWNLOADS)
        if folder.has(file_name):
            # A streaming file source accepts a folder or a glob pattern, but not the plain path of a single file.
            use_glob = isinstance(reader, DataStreamReader) and not folder.has_folder(
                file_name
            )
            return reader.schema(schema).parquet(
                folder / (f"{{{file_name}}}" if use_glob else file_name)
            )
        if name in _REFERENCE_TABLE_KEYS and folder.has(f"{name}.csv"):
            return _read_reference_table(self.spark, folder / f"{name}.csv", name)
        return _read_published_table(
            self._version_of(folder.path), name, self._passing_over
        )


def compute_checksum(df: DataFrame) -> str:
    """Return an order-independent checksum of the rows. Null flags are included because xxhash64 skips nulls."""
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    return str(
        [*df.agg(count("*"), bit_xor(row_hash), F.sum(row_hash % 65_537)).first()]
    )


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    return Tables(spark, source).read(name)


def read_exports(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    """Read the export tables, keyed by survey."""
    tables = Tables(spark, source)
    return {survey: tables.read(name) for survey, name in EXPORT_TABLES.items()}


def _read_reference_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a manually maintained CSV table, failing on duplicate keys, which would double count a region."""
    df = read_csv(spark, path, StructType.fromDDL(INPUT_SCHEMAS[name]), line_end=None)
    if (
        duplicate_key := df.groupBy(_REFERENCE_TABLE_KEYS[name])
        .count()
        .filter("count > 1")
        .drop("count")
        .first()
    ):
        raise ValueError(f"{path} has more than one row for {duplicate_key.asDict()}")
    return df


def _read_published_table(
    version: Version, name: str, excluded_tables: Mapping[str, str]
) -> DataFrame | None:
    schema = StructType.fromDDL(INPUT_SCHEMAS[name])
    candidates = [
        table
        for table in _PUBLISHED_TABLE_ALIASES.get(name, (name,))
        if table != excluded_tables.get(version.root.uri)
    ]
    if latest_table := version.newest(candidates):
        return version.read(latest_table).select(schema.names)
    for table in candidates:
        if f"csv/{table}" in version.exports:
            return read_csv(version.spark, version.export_path(f"csv/{table}"), schema)
    return None


def _load_landed_files(reader: _Reader, path: str) -> DataFrame:
    """List downloaded files as `export_files` rows, with `path` and `length` instead of the content.

    Subfolders between the survey and the file name, such as one per day, separate repeated downloads of
    the same name. `landed_at` is the file's modification time. Files outside this layout have a null survey.
    """
    pattern = f"^.*/{DOWNLOADS}/([^/]+)/({'|'.join(EXPORT_TABLES)})/(?:.*/)?([^/]+)$"
    is_match = col("path").rlike(pattern)
    territory, survey, name = (
        when(is_match, regexp_extract("path", pattern, group)) for group in (1, 2, 3)
    )
    relative_path = substring_index("path", f"/{DOWNLOADS}/", -1)
    file_reader = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
    )
    files = file_reader.load(path).select(
        "path", "modificationTime", "length", col("_metadata.file_path").alias("uri")
    )
    return (files if files.isStreaming else _with_empty_files(files)).select(
        xxhash64("uri").alias("file_id"),
        when(is_match, concat_ws("/", territory, survey, name))
        .otherwise(relative_path)
        .alias("file_name"),
        territory.alias("territory"),
        survey.alias("survey"),
        col("modificationTime").alias("landed_at"),
        "path",
        "length",
    )


def _with_empty_files(files: DataFrame) -> DataFrame:
    """Add rows for zero-byte files, which Spark lists but skips. They are rare, so each is looked up individually."""
    spark = files.sparkSession
    scanned_paths = {urlparse(row.uri).path for row in files.select("uri").collect()}
    empty_files = [
        Folder(spark, unquote(uri))
        for uri in files.inputFiles()
        if urlparse(uri).path not in scanned_paths
    ]
    rows = [(file.uri, file.modified_at(), 0, file.uri) for file in empty_files]
    return files.union(spark.createDataFrame(rows, files.schema)) if rows else files
