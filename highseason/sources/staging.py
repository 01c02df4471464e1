"""Materialize intermediate results as Parquet tables in the shared folder, so they survive executor loss.

Staging an aggregate before joining it back also enables skew join optimisation: Spark splits a hot key
across tasks only when both sides are shuffled for the join.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from highseason.session import configured
from highseason.sources.storage import new_work_folder_path, scratch_folder

Stage = Callable[[DataFrame], DataFrame]


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to Parquet and read them back. The files are retained so the result stays readable."""
    return _written(rows, new_work_folder_path(rows.sparkSession))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like `materialize` whose tables are deleted when the block exits."""
    with scratch_folder(spark) as folder:
        yield lambda rows: _written(rows, folder / uuid.uuid4().hex)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager in which Spark deletes a write's shuffle files as soon as it completes."""
    return configured(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def _written(rows: DataFrame, path: str) -> DataFrame:
    with shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
