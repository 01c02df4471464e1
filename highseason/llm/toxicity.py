"""Detect toxic documents with a bag-of-subword-embeddings classifier.

Case and punctuation are dropped, and each word is represented by its character n-grams of length three to six.
An unseen misspelling therefore still shares most of its vectors with the intended word.
"""

from pyspark.sql import DataFrame

from highseason.llm.subwords import FeatureConfig, TrainingConfig, train
from highseason.llm.words import ALPHANUMERIC

FEATURES = FeatureConfig(
    ALPHANUMERIC, lower=True, gram_lengths=range(3, 7), word_pairs=False, padding=1000
)


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = 0.7,
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train on `labels` (`doc_id` and `label`, where 1 is toxic) and add `score` and `predicted` to every row.

    The score depends only on the full text, so duplicates get the same score, as do all null and blank texts.
    See `subwords.train` for how missing and conflicting labels are handled.
    """
    return train(docs, labels, FEATURES, training).classify(docs, threshold)
