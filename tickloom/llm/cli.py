"""Command-line interface for the corpus operators: ``python -m tickloom.llm <command> <source> ... <target>``."""

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.llm import (
    decontamination,
    exact_dedup,
    language_model,
    line_dedup,
    mixing,
    quality,
    secret_scan,
    simhash,
    site_templates,
    transcripts,
)
from tickloom.session import build_session
from tickloom.sources.folders import temporary_workspaces


def extract_html(
    pages: DataFrame, min_pages: int = site_templates.TemplateRule.min_pages
) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    return site_templates.extract_main_text(
        pages, site_templates.TemplateRule(min_pages)
    )


def format_chats(chats: DataFrame) -> DataFrame:
    """Parse plain-text transcripts into turns and format them as ChatML."""
    return transcripts.format_chats(chats)


def filter_quality(
    documents: DataFrame, labels: DataFrame, min_score: float = quality.MIN_SCORE
) -> DataFrame:
    """Drop low-quality documents using a rule ensemble fitted to the labels."""
    return quality.drop_low_quality(
        documents, quality.fit_quality_model(documents, labels), min_score
    )


def dedup_exact(documents: DataFrame) -> DataFrame:
    """Drop exact duplicates, keeping one document per group."""
    return exact_dedup.drop_exact_duplicates(documents)


def dedup_near(
    documents: DataFrame, max_distance: int = simhash.MAX_DISTANCE
) -> DataFrame:
    """Drop near-duplicates by SimHash fingerprint, keeping one document per group."""
    return simhash.drop_near_duplicates(documents, max_distance=max_distance)


def dedup_lines(
    documents: DataFrame, max_edits: int = line_dedup.MAX_EDITS
) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line, keeping all documents."""
    return line_dedup.remove_duplicate_lines(documents, max_edits)


def decontaminate(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents that are contaminated by benchmark text."""
    return decontamination.drop_contaminated(documents, benchmark)


def cut_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Remove spans of benchmark text, keeping all documents."""
    return decontamination.remove_benchmark_spans(documents, benchmark)


def redact_secrets(documents: DataFrame) -> DataFrame:
    """Redact credentials, keeping all documents."""
    return secret_scan.redact_secrets(
        documents, secret_scan.train_secret_tagger(documents)
    )


def score(documents: DataFrame, training: DataFrame, vocabulary: str = "") -> DataFrame:
    """Compute each document's log10 probability under a language model fitted to the training documents."""
    return language_model.score_texts(
        documents, language_model.train_language_model(training, vocabulary or None)
    )


def mix(
    documents: DataFrame,
    token_share: float = mixing.Mixture.token_share,
    targets: str = "{}",
    topic_column: str = "",
) -> DataFrame:
    """Sample documents to match target proportions such as {"lang": {"en": 3, "de": 1}}."""
    topic = col(topic_column) if topic_column else None
    return mixing.mix(
        documents, mixing.Mixture(json.loads(targets), token_share), topic
    )


# Parameters without a default become positional Parquet table paths; the rest become options.
COMMANDS = (
    extract_html,
    format_chats,
    filter_quality,
    dedup_exact,
    dedup_near,
    dedup_lines,
    decontaminate,
    cut_benchmark,
    redact_secrets,
    score,
    mix,
)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = build_session(args.master)
    inputs = {
        name: (
            spark.read.parquet(getattr(args, name))
            if parameter.default is parameter.empty
            else getattr(args, name)
        )
        for name, parameter in inspect.signature(args.run).parameters.items()
    }
    with temporary_workspaces(spark):
        args.run(**inputs).write.parquet(args.target)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickloom.llm", description="Corpus preparation on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(required=True, metavar="command")
    for func in COMMANDS:
        command = commands.add_parser(
            func.__name__.replace("_", "-"), help=func.__doc__, description=func.__doc__
        )
        command.set_defaults(run=func)
        for name, parameter in inspect.signature(func).parameters.items():
            if parameter.default is parameter.empty:
                command.add_argument(name, help="Parquet table")
            else:
                default = parameter.default
                command.add_argument(
                    f"--{name.replace('_', '-')}", type=type(default), default=default
                )
        command.add_argument("target", help="new folder for the result")
    return parser
