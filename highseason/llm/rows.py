"""Helpers for document keys and for preserving a caller's columns across joins.

A document is identified by its `doc_id` and `text`. Rows that match on both are one document and get the same result.
"Earlier" means the smaller id; null ids sort last, and different texts with the same id are
ordered by a hash of the text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from highseason.sources.staging import Stage

DOC_KEY = ["doc", "variant"]

_NULL_ID_SENTINEL = 2**63 - 1


def document_key() -> list[Column]:
    """Return the `DOC_KEY` columns. They are never null and sort earlier documents first."""
    return [
        coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL)).alias("doc"),
        F.hash("text").alias("variant"),
    ]


def doc_id_from_key(doc: Column) -> Column:
    """Recover `doc_id` from the first key column, mapping the sentinel back to null."""
    return when(doc != _NULL_ID_SENTINEL, doc)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(*document_key(), "text")


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join with `df` as the build side, to avoid sorting the texts."""
    return df.hint("shuffle_hash")


def pack_row(df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Pack all columns into a `row` struct so their names cannot collide with intermediate columns."""
    return df.select(struct("*").alias("row"), *extra_columns)


def unpack_row(df: DataFrame, /, **results: Column) -> DataFrame:
    """Restore the columns packed by `pack_row`. Each result replaces the column of the same name or is appended."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(
            columns | {name: result.alias(name) for name, result in results.items()}
        ).values()
    )


def with_labels(df: DataFrame, labels: DataFrame, stage: Stage) -> DataFrame:
    """Inner join `label` on `doc_id`, ignoring values other than 0 or 1 and ids with conflicting labels."""
    valid_labels = labels.select("doc_id", col("label").cast("int")).filter(
        "label IN (0, 1)"
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("top")
    )
    return df.join(stage(label_ranges.filter("label = top").drop("top")), "doc_id")
