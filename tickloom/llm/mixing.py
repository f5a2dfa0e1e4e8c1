"""Samples documents to meet target token proportions by source, language and topic simultaneously.

Tokens are summed per *cell*, a combination of the three. Iterative proportional fitting (Deming and Stephan,
1940) then scales the cell weights to each margin in turn until they converge. A cell's weight, capped at 1, is the
sampling probability of its documents. The cap is applied during fitting, so other cells compensate for one that is
fully sampled. Only DataFrame functions are used.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    concat,
    least,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    regexp_extract_all,
    size,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tickloom.llm.documents import DOCUMENT_KEY, text_hash, row_struct
from tickloom.llm.sampling import uniform_hash
from tickloom.llm.text import text_or_empty
from tickloom.plans.barrier import with_columns_barrier
from tickloom.plans.lookup import join_lookup
from tickloom.plans.workspace import materialize_parquet

MARGINS = ("topic", "lang", "source")

_SWEEPS_PER_JOB = 5

# Up to this many cells are fitted in a single partition, which avoids shuffles between the steps of an iteration.
_CELLS_PER_TASK = 500_000

# Without a cap, the weight of a level that cannot reach its target would grow without bound.
_MAX_WEIGHT = 1e9


@dataclass(frozen=True)
class Mixture:
    """Configuration for the target data mixture.

    ``targets`` maps a margin to the relative weights of its levels; omitted levels get zero weight, and levels
    without tokens are ignored. Other margins use their observed proportions raised to ``1 / temperature``, which
    upweights rare levels. ``token_share`` is the fraction of all tokens to sample.
    """

    targets: Mapping[str, Mapping[str | None, float]] = field(default_factory=dict)
    token_share: float = 0.5
    temperature: float = 2.0
    seed: int = 0
    tolerance: float = 1e-5
    max_sweeps: int = 100

    def __post_init__(self) -> None:
        if unknown := set(self.targets) - set(MARGINS):
            raise ValueError(
                f"unknown margins {sorted(unknown)}; choose from {MARGINS}"
            )
        if any(
            weight < 0
            for weights in self.targets.values()
            for weight in weights.values()
        ):
            raise ValueError("target weights must not be negative")
        if not 0 < self.token_share <= 1 or self.temperature <= 0:
            raise ValueError("token_share must lie in (0, 1] and temperature above 0")


def build_mixing_plan(
    docs: DataFrame, mixture: Mixture = Mixture(), topic: Column | None = None
) -> DataFrame:
    """Return the cell, ``n_tokens``, calibrated ``probability`` and ``sampled`` flag for each input row.

    ``docs`` must also have ``source`` and ``lang`` columns. ``topic`` defaults to :func:`lexical_topic`.
    Tokens are split on ASCII whitespace. Null is treated as its own level. Null or empty text has no tokens, and
    a cell without tokens has probability 0. Sampling is without replacement, so a level whose target exceeds its
    token count is included in full. If margins conflict, ``source`` takes precedence. Sampling is deterministic
    given the seed, id and text, so task retries and repeated rows get the same result.
    """
    token_counts = materialize_parquet(_assign_cells(docs, topic).drop("row"), "sizes")
    return _with_sample_flag(token_counts, mixture).select(
        *DOCUMENT_KEY, "cell.*", "n_tokens", "probability", "sampled"
    )


def mix(
    docs: DataFrame, mixture: Mixture = Mixture(), topic: Column | None = None
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`build_mixing_plan` samples, using a second scan to avoid shuffling text."""
    return (
        _with_sample_flag(_assign_cells(docs, topic), mixture)
        .filter("sampled")
        .select("row.*")
    )


def lexical_topic(words: Column, n_topics: int = 8, min_word_bytes: int = 6) -> Column:
    """Derive a fallback topic label by bucketing the MinHash of a text's long words, or null if it has none.

    The more vocabulary two texts share, the more likely they are to fall in the same bucket.
    """
    hashes = transform(
        words, lambda word: when(octet_length(word) >= min_word_bytes, xxhash64(word))
    )
    return concat(lit("topic"), pmod(array_min(hashes), lit(n_topics)).cast("string"))


def rake(cells: DataFrame, mixture: Mixture) -> DataFrame:
    """Fit a sampling ``probability`` per cell, given a materialized table with ``cell`` and ``tokens`` columns."""
    single_partition = cells.count() <= _CELLS_PER_TASK
    cells = _with_targets(cells, mixture, single_partition)
    cells = cells.withColumn(
        "weight", when(col("tokens") > 0, float(mixture.token_share)).otherwise(0.0)
    )
    probability = least("weight", lit(1.0))
    for _ in range(0, mixture.max_sweeps, _SWEEPS_PER_JOB):
        for _ in range(_SWEEPS_PER_JOB):
            cells = cells.withColumn("before", probability)
            for margin in MARGINS:
                cells = _with_level_sum(
                    cells, margin, probability * col("tokens"), single_partition
                )
                scaled = coalesce(
                    try_divide(col("weight") * col(f"{margin}_target"), "level_sum"),
                    lit(0.0),
                )
                cells = cells.withColumn(
                    "weight", least(scaled, lit(_MAX_WEIGHT))
                ).drop("level_sum")
        cells = materialize_parquet(cells, "weights")
        if cells.filter(
            F.abs(probability - col("before")) > mixture.tolerance * probability
        ).isEmpty():
            break
    return cells.select("cell", probability.alias("probability"))


def _assign_cells(docs: DataFrame, topic: Column | None) -> DataFrame:
    words = col("words")
    tokenized = docs.select(
        "doc_id",
        text_hash(),
        row_struct(),
        "source",
        "lang",
        *([] if topic is None else [topic.alias("topic")]),
        regexp_extract_all(text_or_empty(), lit(r"\S+"), 0).alias("words"),
    )
    if topic is None:
        tokenized = tokenized.withColumn("topic", lexical_topic(words))
    cell = struct(*(col(margin).cast("string").alias(margin) for margin in MARGINS))
    with_token_counts = with_columns_barrier(
        tokenized, cell=cell, n_tokens=size(words).cast("long")
    )
    return with_token_counts.select(*DOCUMENT_KEY, "row", "cell", "n_tokens")


def _with_sample_flag(df: DataFrame, mixture: Mixture) -> DataFrame:
    """Fit the mixture to the token counts in ``df``, and add the ``probability`` and ``sampled`` columns."""
    cells = materialize_parquet(
        df.groupBy("cell").agg(F.sum("n_tokens").alias("tokens")), "cells"
    )
    is_sampled = uniform_hash(lit(mixture.seed), *DOCUMENT_KEY) < col("probability")
    return join_lookup(df, rake(cells, mixture), "cell", "doc_id").withColumn(
        "sampled", is_sampled
    )


def _with_level_sum(
    cells: DataFrame, margin: str, value: Column, single_partition: bool
) -> DataFrame:
    """Add ``level_sum``, the sum of ``value`` over all cells in the same level of ``margin``.

    Levels can be skewed (one language may have most of the cells), so a window function is used only when all cells
    fit in a single partition. Otherwise the sums are aggregated and joined back.
    """
    level = struct(f"cell.{margin}")
    if single_partition:
        return cells.coalesce(1).withColumn(
            "level_sum", F.sum(value).over(Window.partitionBy(level))
        )
    keyed = materialize_parquet(
        cells.withColumns({"level": level, "cell_hash": xxhash64("cell")}), "cells"
    )
    level_sums = materialize_parquet(
        keyed.groupBy("level").agg(F.sum(value).alias("level_sum")), "levels"
    )
    return join_lookup(keyed, level_sums, "level", "cell_hash").drop(
        "level", "cell_hash"
    )


def _with_targets(
    cells: DataFrame, mixture: Mixture, single_partition: bool
) -> DataFrame:
    """Add ``<margin>_target``, the target token count for the cell's level of each margin."""
    level_tokens = col("level_sum")
    for margin in MARGINS:
        cells = _with_level_sum(cells, margin, col("tokens"), single_partition)
        target_weight = F.pow(level_tokens, 1 / mixture.temperature)
        if margin in mixture.targets:
            target_weight = _lookup_weight(
                col(f"cell.{margin}"), mixture.targets[margin]
            )
        # Prorate each level's target weight across its cells, so that summing over cells counts every level once.
        prorated_weight = target_weight * try_divide("tokens", level_tokens)
        cells = cells.withColumns(
            {f"{margin}_wish": target_weight, f"{margin}_part": prorated_weight}
        ).drop("level_sum")

    totals = cells.agg(
        F.sum("tokens").alias("tokens"), *(F.sum(f"{m}_part").alias(m) for m in MARGINS)
    ).first()
    token_budget = mixture.token_share * (totals["tokens"] or 0)
    targets = (
        (col(f"{m}_wish") * (token_budget / (totals[m] or 1))).alias(f"{m}_target")
        for m in MARGINS
    )
    return cells.select("cell", "tokens", *targets)


def _lookup_weight(level: Column, weights: Mapping[str | None, float]) -> Column:
    named_weights = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    weight_map = map_from_arrays(
        lit(list(named_weights)).cast("array<string>"),
        lit(list(named_weights.values())),
    )
    level_weight = coalesce(try_element_at(weight_map, level), lit(0.0))
    return when(level.isNull(), float(weights.get(None, 0))).otherwise(level_weight)
