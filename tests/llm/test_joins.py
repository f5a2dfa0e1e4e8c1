import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tests.comparing import assert_rows
from tickloom.llm import joins
from tickloom.llm.sampling import bounded_sample
from tickloom.plans.workspace import session_settings


@pytest.mark.parametrize("bits, most_passing", [(64, 20_000), (joins.SIEVE_BITS, 1010)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, bits, most_passing
):
    monkeypatch.setattr(joins, "SIEVE_BITS", bits)
    matched_ids = [
        row.id
        for row in joins.apply_bloom_filter(
            spark.range(20_000), spark.range(1000), ["id"]
        ).collect()
    ]
    assert (
        set(range(1000)) <= set(matched_ids)
        and len(set(matched_ids)) == len(matched_ids) <= most_passing
    )


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    df = spark.range(30_000).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000)
    )
    groups_df = joins.find_duplicate_keys(df, ["key"])
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, shuffle_join_conf):
        joined = (
            joins.salted_join(df, groups_df, ["key"], "id")
            .withColumn("task", spark_partition_id())
            .toPandas()
        )
    assert joined[joined.key == -1].task.value_counts().max() < 3000
    assert_rows(
        joined[["key", "id", "group_size"]].values.tolist(), df.join(groups_df, "key")
    )


def test_bounded_sample_has_expected_size_and_is_independent_of_partitioning(spark):
    df = spark.range(50_000).toDF("doc_id")
    sample = bounded_sample(df, 300).collect()
    assert (
        len(sample) == 300
        and sample == bounded_sample(df.repartition(3), 300).collect()
    )
    assert bounded_sample(df.limit(7), 300).count() == 7
