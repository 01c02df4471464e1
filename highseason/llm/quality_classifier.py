"""Text quality classification using supervised subword embeddings.

Case and punctuation are preserved because they are the main signal for all-caps text, menus and runs of
symbols. Word bigrams are included to detect repetitive text.
"""

from pyspark.sql import DataFrame

from highseason.llm.subwords import FeatureConfig, TrainingConfig, train
from highseason.llm.words import NON_WHITESPACE

FEATURES = FeatureConfig(
    NON_WHITESPACE, lower=False, gram_lengths=range(2, 5), word_pairs=True, padding=100
)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = 0.3,
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train on `labels` (`doc_id` and `label`, where 1 is good) and add `score` and `predicted` to every row.

    A score depends only on the full text, so duplicates get the same score, as do all null and blank
    texts. See `subwords.train` for how missing and conflicting labels are handled.
    """
    return train(docs, labels, FEATURES, training).classify(docs, threshold)
