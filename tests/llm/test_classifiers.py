import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from highseason.llm import quality_classifier, queries, subwords, toxicity
from highseason.llm.quality_classifier import score_quality
from highseason.llm.subwords import TrainingConfig, train
from highseason.llm.toxicity import score_toxicity
from tests.llm.corpus import EDGE_CASE_ROWS, documents, passes_columns_through, words
from tests.support import collect_by_key

# Made-up insults for the tests.
INSULTS = ["snorgwaffle", "blatherskunk", "crudmonger"]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int").coalesce(1)


def make_text_with(rng, extra_words):
    return " ".join(
        rng.sample(all_words := words(rng, 80, 2) + extra_words, len(all_words))
    )


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    rows = [
        (
            doc_id,
            make_text_with(rng, rng.choices(INSULTS, k=2) if doc_id % 5 == 0 else []),
        )
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    labels += [(0, 1), (1, 1), (2, None), (None, 1), (9001, 1)]
    return documents(spark, rows + EDGE_CASE_ROWS), make_labels_df(spark, labels)


@pytest.fixture(scope="module")
def model(corpus):
    return train(*corpus, toxicity.FEATURES)


@pytest.mark.parametrize(
    ("query", "column", "folds", "fold", "threshold"),
    [
        (queries.quality_scores, "quality", 5, 0, 0.3),
        (queries.toxicity_scores, "toxic", 3, 1, 0.7),
    ],
)
def test_classifies_held_out_documents_accurately(
    spark, sample_data, query, column, folds, fold, threshold
):
    data_dir = Path(sample_data).with_name("sf0.1")
    predictions = collect_by_key(query(spark, str(data_dir)), "doc_id")
    assert len(predictions) == pq.read_metadata(data_dir / "documents.parquet").num_rows
    for doc_id, row in predictions.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    labelled = [
        (row[column], predictions[row["doc_id"]])
        for row in pq.read_table(data_dir / "labels.parquet").to_pylist()
    ]
    confusion_matrix = Counter(
        (label, row.predicted) for label, row in labelled if row.held_out
    )
    assert (
        confusion_matrix[0, 0] + confusion_matrix[1, 1]
    ) / confusion_matrix.total() > 0.98
    assert all(
        confusion_matrix[label, label] > 9 * confusion_matrix[label, 1 - label]
        for label in (0, 1)
    )


@pytest.mark.parametrize("holdout", [queries.QUALITY, queries.TOXICITY])
def test_training_excludes_held_out_labels(spark, sample_data, holdout):
    rows = holdout.training_labels(spark, sample_data).collect()
    training_folds = {
        zlib.crc32(str(row.doc_id).encode()) % holdout.folds for row in rows
    }
    assert training_folds == set(range(holdout.folds)) - {holdout.fold}


def test_detects_unseen_misspellings_at_any_position(model):
    rng = random.Random(2)
    misspellings = ["SNORGWAFLE!", "blatherskunkz", "krudmonger"]
    toxic_suffix_text = " ".join(words(rng, 200_000, 2) + misspellings * 4000)
    clean_score, *toxic_scores = model.probabilities(
        pa.array(
            [
                make_text_with(rng, []),
                make_text_with(rng, misspellings),
                toxic_suffix_text,
            ]
        )
    )
    assert clean_score < 0.3 and min(toxic_scores) > 0.7


def test_score_is_softmax_of_mean_embedding(model):
    bags = subwords._FeatureBags(
        text := pa.array(["Crudmonger, né né"]), model.features
    )
    padded_words = (" crudmonger ", " né ", " né ")
    ngram_counts = Counter(
        word[i : i + n]
        for word in padded_words
        for n in range(3, 7)
        for i in range(len(word) - n + 1)
    )
    _, buckets, weights = bags.shares(np.ones(subwords._NUM_BUCKETS, bool))
    assert bags.sizes == [ngram_counts.total() + 3 + model.features.padding]
    assert sorted(np.round(weights * bags.sizes)) == sorted(
        [*ngram_counts.values(), 1, 2]
    )
    embeddings = dict(zip(model.buckets, model.vectors))
    mean_embedding = sum(
        weight * embeddings.get(bucket, 0) for bucket, weight in zip(buckets, weights)
    )
    exp_logits = np.exp(mean_embedding @ model.output + model.bias)
    assert model.probabilities(text) == pytest.approx(
        [exp_logits[1] / exp_logits.sum()], rel=1e-4
    )


def test_model_is_independent_of_partitioning(corpus, model):
    retrained = train(
        corpus[0].repartition(5), corpus[1].repartition(3), toxicity.FEATURES
    )
    assert np.array_equal(retrained.buckets, model.buckets) and np.allclose(
        retrained.vectors, model.vectors
    )


def test_training_sample_respects_limits_without_truncating_texts(corpus):
    texts, is_positive = subwords._sample_training_data(
        *corpus, TrainingConfig(max_texts=30)
    )
    assert (is_positive.sum(), (~is_positive).sum()) == (30, 30)
    texts, is_positive = subwords._sample_training_data(
        *corpus, TrainingConfig(max_bytes=5000)
    )
    assert all(
        4000
        < len("".join(texts.filter(is_positive == label).to_pylist()).encode())
        <= 5000
        for label in (0, 1)
    )
    assert set(texts.to_pylist()) <= {row.text for row in corpus[0].collect()}


@pytest.mark.parametrize("score", [score_quality, score_toxicity])
def test_scores_edge_case_rows(corpus, score):
    actual = score(*corpus).collect()
    assert len(actual) == 400 + len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in actual
    )
    assert len({row.score for row in actual if not (row.text or "").strip()}) == 1


def test_other_columns_pass_through(spark, model):
    assert passes_columns_through(
        lambda docs: model.classify(docs, 0.5),
        documents(spark, EDGE_CASE_ROWS),
        "score",
    )


def test_scores_are_constant_when_a_class_is_missing(spark):
    docs = documents(spark, [(1, "one"), (2, "two"), (3, None)])
    assert [
        row.score for row in score_toxicity(docs, make_labels_df(spark, [])).collect()
    ] == [0.5] * 3
    positive_only_model = train(
        docs, make_labels_df(spark, [(1, 1), (2, 1)]), quality_classifier.FEATURES
    )
    assert positive_only_model.probabilities(
        pa.array(["three", None])
    ) == pytest.approx([0.75] * 2)
    assert score_quality(docs.limit(0), make_labels_df(spark, [(1, 1)])).collect() == []
