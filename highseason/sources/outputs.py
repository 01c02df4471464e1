"""Publish a job's tables atomically.

A run writes plain Parquet, CSV or JSON to a new subfolder of its output folder, then commits a small
manifest under `_published/`. Readers use the latest manifest, so they never see partial output, even
if a run fails midway. No data is overwritten or deleted.
"""

import json
import logging
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from highseason.session import run_concurrently
from highseason.sources.storage import Folder, new_work_folder_path

log = logging.getLogger(__name__)

_MANIFEST_DIR = "_published"


@dataclass
class Version:
    """A snapshot of an output folder.

    Attributes:
        tables: Metadata for each table: its schema, the version that last wrote to it, the folder of its
            last full write and the current folder of each partition overwritten since then.
        exports: The folder of each CSV or JSON export.
        run_id: The ID of the run that published this version, if it provided one.
        notes: Job state persisted between runs.
    """

    spark: SparkSession
    root: Folder
    number: int = 0
    tables: dict[str, dict] = field(default_factory=dict)
    exports: dict[str, str] = field(default_factory=dict)
    run_id: str | None = None
    notes: dict[str, object] = field(default_factory=dict)

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def read(self, table: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given partitions."""
        if table not in self:
            raise KeyError(f"{self.root.path} has no published table {table!r}")
        entry = self.tables[table]
        scan = self.spark.read.schema(StructType.fromJson(entry["schema"])).parquet
        if partitions is None and not entry["rewritten"] and entry["folder"]:
            return scan(self.root / entry["folder"])

        def in_partitions(values: Iterable[int]) -> Column:
            in_list = ", ".join(map(str, values))
            return expr(
                f"{entry['period_column']} IN ({in_list})" if in_list else "false"
            )

        rewritten = entry["rewritten"]
        paths = [
            path
            for path, values in rewritten.items()
            if partitions is None or set(values) & set(partitions)
        ]
        # If no folder contains the requested partitions, scan any one of them to get an empty DataFrame.
        dfs = [
            scan(self.root / path).filter(in_partitions(rewritten[path]))
            for path in paths or list(rewritten)[:1]
        ]
        if entry["folder"]:
            dfs.append(
                scan(self.root / entry["folder"]).filter(
                    ~in_partitions(chain(*rewritten.values()))
                )
            )
        df = reduce(DataFrame.union, dfs)
        return df if partitions is None else df.filter(in_partitions(partitions))

    def newest(self, tables: Iterable[str]) -> str | None:
        """Return the most recently written of the given tables, or None if none exists."""
        existing = (table for table in tables if table in self)
        return max(
            existing,
            key=lambda table: self.tables[table].get("written", 0),
            default=None,
        )

    def folders_in_use(self) -> set[str]:
        """Return the subfolders this version references. Others can be deleted once older versions have no readers."""
        paths = [
            path
            for entry in self.tables.values()
            for path in (entry["folder"], *entry["rewritten"])
            if path
        ]
        return {path.partition("/")[0] for path in (*paths, *self.exports.values())}

    def export_path(self, export: str) -> str:
        return self.root / self.exports[export]


@dataclass
class Draft(Version):
    """The uncommitted next version, initialised with the contents of the current one."""

    suffix: str = field(default_factory=lambda: uuid.uuid4().hex[:8])

    def write(self, table: str, df: DataFrame) -> None:
        """Replace an entire table."""
        folder = self._store(table, df)
        self._list(table, df, folder, "date_key", {})

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        run_concurrently(
            self.spark, (partial(self.write, name, df) for name, df in tables.items())
        )

    def write_apart(
        self,
        df: DataFrame,
        target_table: Column,
        tables: Mapping[str, Sequence[str]],
        sort_by: Sequence[str] = (),
    ) -> None:
        """Replace several tables in one pass, each with its own subset of the columns of `df`.

        `target_table` gives each row's destination table, and `sort_by` sets the sort order within files.
        """
        folder = self._subfolder(next(iter(tables)))
        routed_df = df.withColumn("table", target_table).sortWithinPartitions(
            "table", *sort_by
        )
        routed_df.write.partitionBy("table").parquet(self.root / folder)
        for table, columns in tables.items():
            self.root.make_folder(f"{folder}/table={table}")
            self._list(
                table, df.select(*columns), f"{folder}/table={table}", "date_key", {}
            )

    def write_parts(
        self,
        table: str,
        df: DataFrame,
        partitions: Collection[int],
        column: str = "date_key",
    ) -> None:
        """Replace the given logical partitions (values of an integer column), leaving the others untouched.

        A listed partition with no rows in `df` becomes empty. Files are sorted by the partition column so
        that filtered reads can skip the Parquet pages of other partitions.
        """
        previous = self.tables.get(table, {"folder": None, "rewritten": {}})
        remaining = {
            folder: sorted(set(values) - set(partitions))
            for folder, values in previous["rewritten"].items()
        }
        rewritten = {folder: values for folder, values in remaining.items() if values}
        rewritten[self._store(table, df.sortWithinPartitions(column))] = sorted(
            partitions
        )
        self._list(table, df, previous["folder"], column, rewritten)

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize an intermediate result for reuse by several steps, without publishing it.

        Unlike a cache, it survives executor loss, and Spark adapts the number of files to the data size.
        """
        return self.spark.read.schema(df.schema).parquet(
            self.root / self._store(f"staged/{name}", df)
        )

    def new_export(self, export: str) -> str:
        """Register an export, replacing any earlier one of that name, and return the path to write it to."""
        self.exports[export] = self._subfolder(export)
        return self.export_path(export)

    def _subfolder(self, name: str) -> str:
        return f"v{self.number:08d}-{self.suffix}/{name}"

    def _store(self, table: str, df: DataFrame) -> str:
        folder = self._subfolder(table)
        df.write.parquet(self.root / folder)
        return folder

    def _list(
        self,
        table: str,
        df: DataFrame,
        folder: str | None,
        column: str,
        rewritten: dict,
    ) -> None:
        layout = {"folder": folder, "period_column": column, "rewritten": rewritten}
        self.tables[table] = {
            **layout,
            "written": self.number,
            "schema": df.schema.jsonValue(),
        }


class Output:
    """A versioned output folder that supports one writer at a time. Defaults to a new path in the shared folder."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.root = Folder(spark, path or new_work_folder_path(spark))

    def current(self) -> Version:
        """Return the latest published version, or an empty version if there is none yet."""
        latest_file = self.root.last_match(f"{_MANIFEST_DIR}/*.json")
        manifest = (
            json.loads(self.root.read_text(f"{_MANIFEST_DIR}/{latest_file}"))
            if latest_file
            else {}
        )
        return Version(self.spark, self.root, **manifest)

    @contextmanager
    def publishing(self, run_id: str | None = None) -> Iterator[Draft]:
        """Yield a draft to write to, and publish it if the block exits without an error."""
        current = self.current()
        tables = current.tables
        exports = current.exports
        notes = current.notes
        draft = Draft(
            self.spark, self.root, current.number + 1, tables, exports, run_id, notes
        )
        yield draft
        manifest = {
            "number": draft.number,
            "run_id": run_id,
            "exports": exports,
            "tables": tables,
            "notes": notes,
        }
        self.root.create_text(
            f"{_MANIFEST_DIR}/{draft.number:08d}.json", json.dumps(manifest)
        )
        log.info("published version %d of %s", draft.number, self.root.path)


def publish(spark: SparkSession, output: str | None, **tables: DataFrame) -> Version:
    """Publish the given tables atomically as one version."""
    with Output(spark, output).publishing() as draft:
        draft.write_all(tables)
    return draft


def publish_table(output: str | None, table: str, df: DataFrame) -> DataFrame:
    """Publish one table and return a DataFrame that reads the published data."""
    with Output(df.sparkSession, output).publishing() as draft:
        draft.write(table, df)
    return draft.read(table)
