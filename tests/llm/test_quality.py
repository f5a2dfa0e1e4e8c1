import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import struct

from tests.llm.corpus import EDGE_CASE_ROWS, collect_ids_and_texts, read_table_rows
from tickloom.llm import queries
from tickloom.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tickloom.llm.rule_ensemble import fit_rule_ensemble, fit_lasso_logistic


def make_labels_df(spark, *rows: tuple):
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


def test_classifies_held_out_documents_accurately(spark, data_root):
    scores = queries.quality_scores(spark, f"{data_root}/sf0.1").toPandas()
    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.3)).all()
    )

    scores["quality"] = scores.doc_id.map(
        dict(read_table_rows(f"{data_root}/sf0.1", "labels", "doc_id", "quality"))
    )
    positive_rate = scores[scores.held_out].groupby("quality").predicted.mean()
    assert positive_rate[1] > 0.99 and positive_rate[0] < 0.05


def test_training_excludes_held_out_labels(spark, archive):
    assert all(
        zlib.crc32(str(row.doc_id).encode()) % 5
        for row in queries.read_training_labels(spark, archive).collect()
    )


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = (rng.random((2000, 30)) < 0.4).astype(float)
    labels = (
        rng.random(2000) < 1 / (1 + np.exp(1 - 2 * features[:, 0] + features[:, 1]))
    ).astype(float)
    intercept, weights = fit_lasso_logistic(features, labels, np.full(30, 0.02))
    residuals = labels - 1 / (1 + np.exp(-intercept - features @ weights))
    gradient = residuals @ features / len(labels)
    assert np.flatnonzero(weights).tolist() == [0, 1] and abs(residuals.mean()) < 1e-5
    assert (
        gradient[:2] == pytest.approx([0.02, -0.02], abs=1e-4)
        and np.abs(gradient[2:]).max() <= 0.02
    )


def test_learns_conjunction_with_few_rules_and_scores_without_udf(spark, plan_of):
    features = pd.DataFrame(
        np.random.default_rng(1).random((4000, 3)), columns=["x", "y", "noise"]
    )
    labels = ((features.x > 0.5) & (features.y <= 0.3)).to_numpy()
    model = fit_rule_ensemble(
        {name: features[name].to_numpy()[:3000] for name in features},
        labels[:3000].astype(float),
    )
    assert len(model.rules) < 25 and {
        condition.feature for condition in model.rules[0][0]
    } == {"x", "y"}

    scored_df = spark.createDataFrame(features[3000:]).select(
        model.probability(struct(*features.columns))
    )
    assert "Python" not in plan_of(scored_df)
    assert (
        np.mean(
            [
                (score > 0.5) == label
                for (score,), label in zip(scored_df.collect(), labels[3000:])
            ]
        )
        > 0.98
    )


def test_filter_computes_features_once_without_shuffle(spark, archive, plan_of):
    docs = queries.read_table(spark, archive, "documents")
    plan = plan_of(
        drop_low_quality(
            docs,
            fit_quality_model(docs, queries.read_training_labels(spark, archive), 200),
        )
    )
    assert plan.count("measure(") == 1 and "Exchange" not in plan


def test_edge_case_rows(spark, odd_docs):
    labels = make_labels_df(
        spark,
        (1, 0),
        (2, 0),
        (3, 0),
        (3, 1),
        (4, 1),
        (5, 1),
        (9, 1),
        (10, None),
        (None, 0),
        (77, 0),
    )
    model = fit_quality_model(odd_docs, labels)
    scores = score_quality(odd_docs, model).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 < row.score < 1 for row in scores
    )
    assert len({row.score for row in scores if row.doc_id in (1, 2)}) == 1
    assert len(collect_ids_and_texts(drop_low_quality(odd_docs, model))) == sum(
        row.predicted for row in scores
    )


def test_empty_input_empty_labels_or_single_class(spark, no_docs, odd_docs):
    assert (
        collect_ids_and_texts(
            drop_low_quality(
                no_docs, fit_quality_model(no_docs, make_labels_df(spark, (1, 1)))
            )
        )
        == []
    )
    for labels, expected in (
        (make_labels_df(spark), 0.5),
        (make_labels_df(spark, (4, 1), (9, 1)), 0.75),
    ):
        (actual,) = {
            row.score
            for row in score_quality(
                odd_docs, fit_quality_model(odd_docs, labels)
            ).collect()
        }
        assert actual == pytest.approx(expected)
