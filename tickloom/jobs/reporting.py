"""The scheduled analytics job."""

from pyspark.sql import SparkSession

from tickloom.analytics.summary import build_symbol_scorecard
from tickloom.sources.folders import validate_disjoint_paths
from tickloom.sources.lake import read_stored_bars


def run_analytics(
    spark: SparkSession, source: str, target: str, mode: str = "errorifexists"
) -> None:
    """Build the per-symbol scorecard from the stored bars at ``source`` and write it to ``target``."""
    validate_disjoint_paths(spark, source, target)
    build_symbol_scorecard(read_stored_bars(spark, source)).write.parquet(target, mode)
