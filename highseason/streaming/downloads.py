"""Incrementally update fact tables as downloads arrive.

A new download retracts all rows of the previous download with the same name, which a streaming
aggregation cannot express. Each stream therefore publishes the current downloads and their typed rows
alongside its fact table. A micro-batch replaces the rows of updated files and rebuilds only the
affected partitions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lit, struct

from highseason.operators import exports
from highseason.operators.revisions import parts_in
from highseason.session import run_concurrently
from highseason.sources import downloads
from highseason.sources.layouts import ARRIVALS, HOTELS, SPENDING
from highseason.sources.outputs import Draft
from highseason.sources.tables import Source, Tables, read_table
from highseason.streaming.runner import (
    AVAILABLE_NOW,
    PARTITION_COLUMN,
    TriggerConfig,
    run_stream,
    get_partition_key,
)


def stream_hotel_files(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the `live_hotel` fact table so it matches a batch load of each hotel file's latest download."""
    return _StreamingFact("live_hotel", [HOTELS], exports.hotel_fact, source).follow(
        spark, output, pace
    )


def stream_international_files(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the `live_international` fact table, completing each month when its second survey arrives."""
    fact = _StreamingFact(
        "live_international", [ARRIVALS, SPENDING], exports.international_fact, source
    )
    return fact.follow(spark, output, pace)


@dataclass(frozen=True)
class _StreamingFact:
    """A fact `table` that `build` derives from the typed rows of the given `surveys`.

    Three supporting tables track state by `file_name`: `<table>_downloads` holds the latest download of
    each file and the partitions it covers, `<table>_rows` its typed rows and `<table>_rejects` its rejects.
    Region labels are resolved at ingestion, so later mapping changes do not affect existing rows.
    """

    table: str
    surveys: Sequence[str]
    build: Callable[..., DataFrame]
    source: Source

    def follow(
        self, spark: SparkSession, output: str | None, pace: TriggerConfig
    ) -> DataFrame:
        file_stream = Tables(spark, self.source).stream(
            "export_files", pace.files_per_batch
        )
        return run_stream(self.table, file_stream, self._apply, output, pace)

    def _apply(self, batch: DataFrame, draft: Draft) -> None:
        file_key = get_partition_key(draft, "file_name")
        fact_key = get_partition_key(draft, "region_key", "date_key")
        file_partitions = parts_in(batch.select(file_key), PARTITION_COLUMN)
        updates = draft.stage("renewed", self._renewals(batch, draft, file_partitions))
        lines = draft.stage(
            "lines",
            downloads.read_lines(
                downloads.filter_by_surveys(batch, self.surveys), updates
            ),
        )
        new_rows = draft.stage("typed", self._typed(lines).select("*", fact_key))
        partitions_by_file = new_rows.groupBy("file_name").agg(
            collect_set(PARTITION_COLUMN).alias("covers")
        )
        fact_partitions = parts_in(
            new_rows.select(PARTITION_COLUMN).union(
                updates.select(explode("covered_before"))
            ),
            PARTITION_COLUMN,
        )

        def replace_file_rows(
            suffix: str, df: DataFrame, partitions: list[int]
        ) -> None:
            if (table := f"{self.table}_{suffix}") in draft:
                df = df.unionByName(
                    draft.read(table, partitions).join(
                        updates, "file_name", "left_anti"
                    )
                )
            draft.write_parts(table, df, partitions, PARTITION_COLUMN)

        def rebuild_fact() -> None:
            replace_file_rows("rows", new_rows, fact_partitions)
            typed_rows = draft.read(f"{self.table}_rows", fact_partitions)
            fact = self.build(
                *(typed_rows.filter(col("survey") == survey) for survey in self.surveys)
            )
            draft.write_parts(
                self.table,
                fact.select("*", fact_key),
                fact_partitions,
                PARTITION_COLUMN,
            )

        current_downloads = updates.drop("covered_before").join(
            partitions_by_file, "file_name", "left"
        )
        file_tables = {
            "downloads": current_downloads,
            "rejects": downloads.select_rejects(lines),
        }
        writes = (
            partial(
                replace_file_rows, suffix, df.select("*", file_key), file_partitions
            )
            for suffix, df in file_tables.items()
        )
        run_concurrently(draft.spark, [rebuild_fact, *writes])

    def _renewals(
        self, batch: DataFrame, draft: Draft, file_partitions: list[int]
    ) -> DataFrame:
        """Return the batch's downloads that are now the latest per file name, with their predecessors' partitions.

        File names are tracked across all surveys, since a download for one survey can replace one for another.
        """
        candidates = batch.selectExpr(
            "file_name",
            "landed_at",
            "file_id",
            "false AS known",
            "CAST(NULL AS array<long>) AS covers",
        )
        if (table := f"{self.table}_downloads") in draft:
            candidates = candidates.unionByName(
                draft.read(table, file_partitions)
                .drop(PARTITION_COLUMN)
                .withColumn("known", lit(True))
            )
        latest = F.max(struct("landed_at", "file_id", "known"))
        return (
            candidates.groupBy("file_name")
            .agg(latest.alias("latest"), F.max("covers").alias("covered_before"))
            .filter("NOT latest.known")
            .select("file_name", "latest.landed_at", "latest.file_id", "covered_before")
        )

    def _typed(self, lines: DataFrame) -> DataFrame:
        labels = read_table(lines.sparkSession, self.source, "region_labels")
        typed_dfs = (
            exports.figures(
                downloads.select_export_rows(lines, survey), labels, survey
            ).withColumn("survey", lit(survey))
            for survey in self.surveys
        )
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), typed_dfs
        )
