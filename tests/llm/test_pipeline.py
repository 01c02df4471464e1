import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from highseason.sources.staging import materialize
from highseason.sources.storage import get_shared_folder
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns, words

# Synthetic toxic term used only for testing.
INSULT = "snorgwaffle"


def make_corpus_df(spark, rows):
    metadata_cols = [
        "'xx' AS lang",
        "string(NULL) AS source",
        "bigint(len(text)) AS n_chars",
    ]
    conflicting_cols = [
        f"7 AS {name}" for name in ("score", "n_removed", "is_first", "contaminated")
    ]
    return with_conflicting_columns(
        documents(spark, rows).selectExpr("*", *metadata_cols, *conflicting_cols)
    )[0]


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Return the synthetic texts and a dict of the input DataFrame and each stage's output."""
    rng = random.Random(1)
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = {
        doc_id: " ".join(words(rng, 80) + [INSULT] * 3 * (doc_id < 30))
        for doc_id in range(100)
    }
    eval_text = " ".join(words(rng, 15))
    texts |= {
        100: texts[50],
        101: f"{' '.join(words(rng, 60))}\n{texts[51]} more",
        102: texts[52].replace(" ", "\n", 40),
        103: f"{' '.join(words(rng, 60))} {eval_text}",
        104: " ".join(words(rng, 30_000, 4)),
    }
    labels = [(doc_id, 1, int(doc_id < 30)) for doc_id in range(100)]
    tables = {
        "labels": (labels, ["doc_id", "quality", "toxic"]),
        "benchmark": ([(1, eval_text)], ["item_id", "text"]),
    }
    for name, table in tables.items():
        spark.createDataFrame(*table).coalesce(1).write.parquet(
            f"{folder}/{name}.parquet"
        )
    docs = materialize(make_corpus_df(spark, [*texts.items(), *EDGE_CASE_ROWS]))
    results = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, folder))
    return texts, results


def test_each_stage_drops_exactly_the_expected_documents(planted):
    texts, results = planted
    ids = [
        {row.doc_id for row in docs.collect()} & set(texts) for docs in results.values()
    ]
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        set(range(30)),
        {100},
        {102},
        {103},
        set(),
    ]


def test_only_documents_with_removed_lines_are_modified(planted):
    texts, results = planted
    assert all(
        docs.schema == results["input"].schema
        for name, docs in results.items()
        if name != "bpe"
    )
    input_rows = set(results["input"].collect())
    (changed,) = set(results["decontamination"].collect()) - input_rows
    assert (changed.doc_id, changed.text, changed.n_chars) == (
        101,
        texts[101].split("\n")[0],
        len(changed.text),
    )


def test_edge_case_rows_are_output_once_and_tokenization_round_trips(planted):
    texts, results = planted
    edge_cases = [
        row[:2]
        for row in results["decontamination"].collect()
        if row.doc_id not in texts
    ]
    assert set(edge_cases) == set(EDGE_CASE_ROWS) and len(edge_cases) == len(
        set(EDGE_CASE_ROWS)
    )
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids)
        for row in results["bpe"].collect()
    )


def test_drops_most_toxic_and_keeps_most_clean_sample_documents(spark, sample_data):
    output_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, sample_data).select("doc_id").collect()
    }
    labels = pq.read_table(f"{sample_data}/labels.parquet").to_pylist()
    clean_ids, toxic_ids = (
        {row["doc_id"] for row in labels if row["toxic"] == label} for label in (0, 1)
    )
    assert len(output_ids & toxic_ids) < 0.2 * len(toxic_ids) and len(
        output_ids & clean_ids
    ) > 0.7 * len(clean_ids)


def test_empty_input_returns_no_rows_and_intermediate_data_is_cleaned_up(
    spark, sample_data, tmp_path
):
    for table in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample_data}/{table}").empty_table(), tmp_path / table
        )
    shared_folder = Path(get_shared_folder(spark).removeprefix("file:"))
    existing_markers = set(shared_folder.rglob("_SUCCESS"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert len(set(shared_folder.rglob("_SUCCESS")) - existing_markers) <= 3
