"""Convert raw documents to token IDs for training: `python corpus_pipeline.py DATA_FOLDER OUTPUT`.

The data folder contains the Parquet tables `documents`, `labels` and `benchmark`. Each stage consumes the
full output of the previous one, and all but the last preserve the input columns. Documents with null or
blank text pass every filter and produce no tokens.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from highseason.llm import bpe
from highseason.llm.decontamination import find_contamination
from highseason.llm.jaccard_join import deduplicate_documents
from highseason.llm.line_dedup import remove_repeated_lines
from highseason.llm.queries import TOXICITY, read
from highseason.llm.rows import pack_row, unpack_row
from highseason.llm.toxicity import score_toxicity
from highseason.llm.words import WORD_PATTERN
from highseason.session import start_session
from highseason.sources.staging import materialize, workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on `labels`."""
    scored_df = score_toxicity(
        _pack_original_row(docs), TOXICITY.training_labels(spark, sf_dir)
    )
    return unpack_row(scored_df.filter("predicted = 0"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that lose all their words as a result."""
    deduped_df = remove_repeated_lines(_pack_original_row(docs))
    length_columns = (
        {"n_chars": length("text").cast(docs.schema["n_chars"].dataType)}
        if "n_chars" in docs.columns
        else {}
    )
    filtered_df = deduped_df.filter(
        (col("n_removed") == 0) | col("text").rlike(WORD_PATTERN)
    )
    return unpack_row(filtered_df, text=col("text"), **length_columns)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document in each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return deduplicate_documents(docs, width=5, threshold=0.8)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a `benchmark` item or contain a shorter item in full."""
    return unpack_row(
        find_contamination(
            _pack_original_row(docs), read(spark, sf_dir, "benchmark")
        ).filter("NOT contaminated")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs and whether they decode back to the original text."""
    return docs.select(
        "doc_id", "text", bpe.round_trip("text", bpe.Vocabulary()).alias("tokens")
    ).select(
        "doc_id",
        col("tokens.ids").alias("token_ids"),
        size("tokens.ids").cast("long").alias("n_tokens"),
        (col("tokens.decoded") == coalesce("text", lit(""))).alias("round_trips"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`. Each result is written to shared storage and read by the next stage."""
    docs, (*cleaning_stages, (_, final_transform)) = (
        read(spark, sf_dir, "documents"),
        STAGES,
    )
    with workspace(spark) as stage:
        for _, transform in cleaning_stages:
            docs = stage(transform(spark, docs, sf_dir))
        return materialize(final_transform(spark, docs, sf_dir))


def _pack_original_row(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, and pack the original row so operator outputs cannot overwrite its columns."""
    return pack_row(docs, col("doc_id"), col("text"))


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(start_session(), sys.argv[1]).write.parquet(sys.argv[2])
