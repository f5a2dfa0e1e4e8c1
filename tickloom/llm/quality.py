"""An interpretable document quality classifier built from a few weighted rules over text statistics.

The model is fitted on a bounded sample of labelled documents. Scoring takes one scan with no shuffle and depends
only on the text. Null and empty texts are scored with all statistics set to zero.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tickloom.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from tickloom.llm.sampling import bounded_sample
from tickloom.llm.text_statistics import STATISTICS, text_statistics
from tickloom.plans.workspace import materialize_parquet

MAX_TRAINING_ROWS = 20_000
MIN_SCORE = 0.3

_JITTER = 0.1
_MIN_JITTERED_ROWS = 4000


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> RuleEnsemble:
    """Fit a model on up to ``max_training_rows`` documents found in ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Documents are sampled by id hash. Null ids and labels are ignored, conflicting labels resolve to low quality,
    and rows are deduplicated by id. If there are no labels, every text scores 0.5.
    """
    valid_labels = (
        labels.filter(col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.min(col("quality").cast("double")).alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    examples = (
        docs.select("doc_id", "text")
        .join(
            broadcast(
                bounded_sample(
                    materialize_parquet(valid_labels, "labels"), max_training_rows
                )
            ),
            "doc_id",
        )
        .select("doc_id", "quality", text_statistics(col("text")).alias("statistics"))
        .groupBy("doc_id", "quality")
        .agg(F.max("statistics").alias("statistics"))
    )
    rows = sorted(examples.select("quality", "statistics.*").collect())
    targets, *feature_columns = _add_jitter(
        np.array(rows).reshape(-1, 1 + len(STATISTICS)).T
    )
    return fit_rule_ensemble(dict(zip(STATISTICS, feature_columns)), targets)


def quality_score(model: RuleEnsemble, text: Column) -> Column:
    """Return the predicted probability, from 0 to 1, that the text is high quality."""
    return model.probability(text_statistics(text))


def score_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= min_score``, else 0) for each input row."""
    scored = docs.select("doc_id", quality_score(model, col("text")).alias("score"))
    return scored.withColumn("predicted", (col("score") >= min_score).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``min_score``."""
    return docs.filter(quality_score(model, col("text")) >= min_score)


def _add_jitter(training_data: np.ndarray) -> np.ndarray:
    """Oversample small samples, then apply multiplicative noise to the features. Row 0 (the labels) gets no noise.

    Many rules separate a few hundred documents equally well. Jitter favours those with a wide margin.
    """
    has_both_classes = len(set(training_data[0])) > 1
    augmented = np.tile(
        training_data,
        max(1, _MIN_JITTERED_ROWS // training_data.shape[1]) if has_both_classes else 1,
    ).copy()
    augmented[1:] *= np.random.default_rng(0).lognormal(0, _JITTER, augmented[1:].shape)
    return augmented
