"""Build a training corpus from a table of raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``, ``labels``
and ``benchmark`` tables, and returns a filtered ``docs`` with the same schema. Every stage treats null text as empty
and accepts empty input. Fully duplicated rows appear at most once after the second stage.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.decontamination import drop_contaminated
from tickloom.llm.exact_dedup import drop_exact_duplicates
from tickloom.llm.mixing import mix
from tickloom.llm.quality import drop_low_quality, fit_quality_model
from tickloom.llm.queries import read_table, read_training_labels
from tickloom.llm.simhash import drop_near_duplicates
from tickloom.sources.folders import materialize_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a rule ensemble trained on the labelled documents."""
    return drop_low_quality(
        docs, fit_quality_model(docs, read_training_labels(spark, sf_dir))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the highest ID in each group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID per connected component, linking SimHash fingerprints within Hamming distance 2."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, upweighting rare sources, languages and topics."""
    return mix(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared directory for the next stage.

    Once a stage's output is written, its intermediate tables and the previous stage's output are deleted. The directory
    therefore holds at most two versions of the corpus, and only the final one after the run.
    """
    return _run_stages(STAGES, spark, sf_dir)


def _run_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    if not stages:
        return read_table(spark, sf_dir, "documents")
    *upstream_stages, (name, stage) = stages
    return materialize_result(
        spark,
        lambda: stage(spark, _run_stages(upstream_stages, spark, sf_dir), sf_dir),
        name,
    )
