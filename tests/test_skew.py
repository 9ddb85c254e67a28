import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from tillworks.operators.skew import lookup


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_balances_hot_and_null_keys_without_changing_join_result(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(60_000).selectExpr(
        "id AS n", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = session.range(50_000).selectExpr("id AS key", "-id AS value")
    joined_df = lookup(skewed_df, lookup_df, "key", "n", how)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(skewed_df.join(lookup_df, "key", how))
    )
    partition_sizes = [
        count
        for _, count in collect_rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert max(partition_sizes) < 1.5 * sum(partition_sizes) / len(partition_sizes)
