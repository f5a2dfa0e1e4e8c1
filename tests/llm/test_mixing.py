import random

import pytest
from pyspark.sql.functions import lit, substring

from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, collect_ids_and_texts
from tickloom.llm import mixing, queries
from tickloom.llm.mixing import MARGINS, Mixture, mix, build_mixing_plan
from tickloom.plans import lookup

TARGETS = {
    "source": {"web": 2, "books": 1, None: 1},
    "lang": {"en": 3, "de": 2},
    "topic": {"art": 1, "law": 1},
}


def first_word():
    return substring("text", 1, 3)


@pytest.fixture(scope="module")
def skewed_docs(spark):
    """Documents with correlated source, language, topic and length."""
    rng, rows = random.Random(2), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", None, "spam"], [12, 2, 4, 2])[0]
        lang = "de" if rng.random() < (0.6 if source == "books" else 0.25) else "en"
        topic = "law" if rng.random() < (0.6 if lang == "de" else 0.3) else "art"
        rows.append(
            (
                doc_id,
                f"{topic} " * rng.randint(1, 20 if source == "books" else 8),
                lang,
                source,
            )
        )
    return make_documents_df(spark, rows)


def test_all_three_marginals_match_targets(skewed_docs):
    plan = build_mixing_plan(
        skewed_docs, Mixture(TARGETS, token_share=0.4), first_word()
    ).toPandas()
    token_budget = 0.4 * plan.n_tokens.sum()
    for margin, weights in TARGETS.items():
        for level, weight in weights.items():
            rows = plan[plan[margin].isin([level])]
            target = token_budget * weight / sum(weights.values())
            assert (rows.n_tokens * rows.probability).sum() == pytest.approx(
                target, rel=1e-4
            )
            assert rows.n_tokens[rows.sampled].sum() == pytest.approx(target, rel=0.08)
    assert not plan.sampled[plan.source == "spam"].any()


def test_source_smaller_than_target_is_fully_sampled(skewed_docs):
    mixture = Mixture({"source": {"books": 9, "web": 1, "absent": 5}}, max_sweeps=10)
    plan = build_mixing_plan(skewed_docs, mixture, first_word()).toPandas()
    web_rows = plan[plan.source == "web"]
    assert plan.sampled[plan.source == "books"].all() and plan.probability.max() == 1
    assert (web_rows.n_tokens * web_rows.probability).sum() == pytest.approx(
        0.05 * plan.n_tokens.sum(), rel=0.02
    )


def test_sampling_is_independent_of_partitioning_and_broadcast(
    skewed_docs, monkeypatch
):
    mixture = Mixture(TARGETS, max_sweeps=5)
    expected = build_mixing_plan(skewed_docs, mixture, first_word()).collect()
    monkeypatch.setattr(mixing, "_CELLS_PER_TASK", 4)
    # Above the per-task cell limit, windows must not be used: they put a whole level in one partition.
    monkeypatch.delattr(mixing, "Window")
    monkeypatch.setattr(lookup, "MAX_BROADCAST_VALUES", 0)
    assert_rows(
        build_mixing_plan(skewed_docs.repartition(5), mixture, first_word()), expected
    )


def test_default_shares_are_proportional_to_sqrt_of_token_counts(spark, archive):
    plan = queries.source_mixture(spark, archive).toPandas()
    plan["expected"] = plan.n_tokens * plan.probability
    for margin in MARGINS:
        totals = plan.groupby(margin, dropna=False)[["n_tokens", "expected"]].sum()
        target_shares = totals.n_tokens**0.5 / (totals.n_tokens**0.5).sum()
        assert (
            totals.expected / (0.5 * plan.n_tokens.sum()) - target_shares
        ).abs().max() < 0.01


def test_sample_matches_mixing_plan_without_shuffle(skewed_docs, plan_of):
    mixture = Mixture(TARGETS, max_sweeps=5)
    sample = mix(skewed_docs, mixture, first_word())
    assert "hashpartitioning" not in plan_of(sample)
    assert_rows(
        sample.select("doc_id"),
        build_mixing_plan(skewed_docs, mixture, first_word()).where("sampled")[
            ["doc_id"]
        ],
    )


def test_edge_case_rows(odd_docs):
    plan = build_mixing_plan(odd_docs, Mixture(max_sweeps=5)).collect()
    assert len(plan) == len(EDGE_CASE_ROWS) and all(
        0 <= row.probability <= 1 for row in plan
    )
    assert_rows(
        collect_ids_and_texts(
            mix(odd_docs, Mixture(token_share=1, temperature=1), lit("all"))
        ),
        EDGE_CASE_ROWS,
    )


def test_empty_input_or_zero_tokens(spark, no_docs):
    assert collect_ids_and_texts(mix(no_docs)) == []
    assert_rows(
        build_mixing_plan(make_documents_df(spark, [(1, None)])).select(
            "probability", "sampled"
        ),
        [(0.0, False)],
    )


@pytest.mark.parametrize(
    "settings",
    [
        {"targets": {"colour": {}}},
        {"targets": {"lang": {"en": -1}}},
        {"token_share": 0},
    ],
)
def test_rejects_invalid_mixture_settings(settings):
    with pytest.raises(ValueError):
        Mixture(**settings)
