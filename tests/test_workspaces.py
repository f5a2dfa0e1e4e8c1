from pathlib import Path
from urllib.parse import urlparse

import pytest

from tickloom.plans.workspace import materialize_parquet
from tickloom.sources.folders import materialize_result, temporary_workspaces


def get_table_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_materialize_result_keeps_result_and_removes_only_intermediate_tables(spark):
    upstream = materialize_parquet(spark.range(10))
    intermediates = []

    def compute():
        intermediates.append(materialize_parquet(upstream.filter("id < 5")))
        intermediates.append(
            materialize_result(
                spark, lambda: intermediates[0].filter("id > 0"), "inner"
            )
        )
        return intermediates[1].filter("id % 2 = 0")

    result = materialize_result(spark, compute, "outer")
    downstream = materialize_parquet(result)
    assert sorted(row.id for row in result.collect()) == [2, 4]
    assert not any(get_table_dir(df).exists() for df in intermediates)
    assert (upstream.count(), downstream.count()) == (10, 2)


def test_temporary_workspace_is_removed_on_failure(spark):
    with pytest.raises(RuntimeError, match="midway"), temporary_workspaces(spark):
        table_dir = get_table_dir(materialize_parquet(spark.range(3)))
        raise RuntimeError("midway")
    assert not table_dir.parent.exists()
    assert get_table_dir(materialize_parquet(spark.range(3))).parent != table_dir.parent
