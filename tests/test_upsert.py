from datetime import date

import pytest

from tests.comparing import assert_rows
from tickloom.sources.upsert import read_partitions, upsert


@pytest.mark.parametrize(
    "kind, touched, untouched, new",
    [
        ("bigint", [-3, 1, None], 11, 7),
        (
            "date",
            [date(1, 1, 1), date(1582, 10, 10), date(2024, 5, 1), None],
            date(2024, 5, 2),
            date(9999, 12, 31),
        ),
    ],
)
def test_upsert_lists_files_only_in_affected_partitions(
    spark, tmp_path, kind, touched, untouched, new
):
    path = str(tmp_path / "table")
    schema = f"part {kind}, load int"
    input_file_counts = []
    batches = [
        [(partition, 0) for partition in (*touched, untouched)],
        [(partition, 1) for partition in (*touched, new)],
    ]

    def merge(existing_df, updates_df):
        input_file_counts.append(len(existing_df.inputFiles()))
        return existing_df.unionByName(updates_df)

    for batch_id, rows in enumerate(batches):
        upsert(
            spark.createDataFrame(rows, schema),
            path,
            schema,
            "part",
            merge,
            str(batch_id),
        )
    assert input_file_counts == [0, len(touched)]
    assert_rows(
        spark.read.schema(schema).parquet(path).select("part", "load"),
        batches[0] + batches[1],
    )


def test_rejects_partition_values_that_spark_would_escape_in_paths(spark, tmp_path):
    with pytest.raises(TypeError, match="dates or whole numbers"):
        read_partitions(
            spark, str(tmp_path), "symbol string, price double", "symbol", ["BRK/B"]
        )
