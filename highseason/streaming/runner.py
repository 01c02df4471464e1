"""Run streaming queries that publish each micro-batch as a new version of an output directory.

Tables grow with the number of regions, and nearly every batch updates the same few months. Each table is therefore
partitioned by period and by a hash bucket of region or territory, and a batch rewrites only the affected partitions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, expr

from highseason.operators.revisions import replace_rows
from highseason.sources.outputs import Draft, Output

PARTITION_COLUMN = "part"
BUCKETS_SETTING = "spark.highseason.streamBuckets"
_DEFAULT_BUCKETS = 128


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a streaming query.

    Attributes:
        files_per_batch: Maximum number of input files per micro-batch; all available files if unset.
        every: Processing-time trigger interval, such as '10 minutes'; the query runs until stopped. If
            unset, the query processes the available input and exits; the next run resumes from the checkpoint.
    """

    files_per_batch: int | None = None
    every: str | None = None


AVAILABLE_NOW = TriggerConfig()


def get_partition_key(
    draft: Draft, bucket_column: str, period_column: str | None = None
) -> Column:
    """Return the partition key expression. The first batch written to an output directory fixes the bucket count."""
    num_buckets = draft.notes.setdefault(
        "buckets", int(draft.spark.conf.get(BUCKETS_SETTING, str(_DEFAULT_BUCKETS)))
    )
    return expr(
        f"{period_column or 0} * {num_buckets}L + pmod(xxhash64({bucket_column}), {num_buckets})"
    ).alias(PARTITION_COLUMN)


def run_stream(
    table: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, Draft], None],
    output: str | None,
    trigger: TriggerConfig,
) -> DataFrame:
    """Write each micro-batch to a new version of `output` with `process_batch`, and return the final table.

    Spark replays an interrupted batch on restart, so `process_batch` must be idempotent
    to ensure that no input is lost or duplicated.
    """
    spark = stream.sparkSession
    target = Output(spark, output)

    def publish_batch(batch: DataFrame, _batch_id: int) -> None:
        with target.publishing() as draft:
            process_batch(batch, draft)

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", target.root / f"_checkpoints/{table}")
        .foreachBatch(publish_batch)
    )
    writer = (
        writer.trigger(processingTime=trigger.every)
        if trigger.every
        else writer.trigger(availableNow=True)
    )
    query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if table not in target.current():
        publish_batch(spark.createDataFrame([], stream.schema), 0)
    return target.current().read(table).drop(PARTITION_COLUMN)


def upsert_stream(
    table: str,
    aggregation: DataFrame,
    keys: Sequence[str],
    output: str | None,
    trigger: TriggerConfig,
    transform: Callable[
        [DataFrame, list[int]], DataFrame
    ] = lambda updates, periods: updates,
    keep: str = "true",
) -> DataFrame:
    """Upsert the rows updated by a streaming aggregation, rewriting only the affected partitions.

    Each batch is staged first, so that the aggregation runs once however often its updates are read.

    Args:
        keys: Key columns of the aggregation and the table: a period (month or year), then a region.
        transform: Converts a batch's updates, given their periods, into rows of the table.
        keep: SQL predicate on the transformed rows. A key whose new row fails it is deleted from the table.
    """
    period_column, region_column = keys

    def upsert_batch(batch: DataFrame, draft: Draft) -> None:
        partition_key = get_partition_key(draft, region_column, period_column)
        updates = draft.stage("updates", batch)
        periods, affected_partitions = updates.agg(
            collect_set(period_column), collect_set(partition_key)
        ).first()
        df = transform(updates, periods).select("*", partition_key)
        if table in draft:
            df = replace_rows(draft.read(table, affected_partitions), df, keys)
        draft.write_parts(table, df.filter(keep), affected_partitions, PARTITION_COLUMN)

    return run_stream(table, aggregation, upsert_batch, output, trigger)
